-- Every reported ticker against trades over its own window (open_time, close_time].
WITH t AS (
  SELECT symbol, trade_id, price, qty, time FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), pt AS (SELECT * FROM t WHERE price IS NOT NULL AND qty IS NOT NULL)
SELECT d.id, d.symbol, d.count AS reported_count, count(pt.trade_id) AS computed_count,
       d.volume AS reported_volume, sum(pt.qty) AS computed_volume,
       d.last_price AS reported_last, last(pt.price ORDER BY pt.time, pt.trade_id) AS computed_last
FROM daily_ticker d LEFT JOIN pt ON pt.symbol = d.symbol AND pt.time > d.open_time AND pt.time <= d.close_time
GROUP BY d.id, d.symbol, d.count, d.volume, d.last_price
