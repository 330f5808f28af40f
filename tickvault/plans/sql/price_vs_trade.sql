-- Each polled price against the last first-loaded priced trade at or before the poll.
WITH t AS (
  SELECT symbol, trade_id, price, time FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), pt AS (SELECT * FROM t WHERE price IS NOT NULL)
SELECT p.id, p.symbol, p.time, p.price, m.trade_id, m.price AS trade_price, m.time AS trade_time,
       CASE WHEN m.price <> 0 THEN (p.price - m.price) / m.price * 10000 END AS diff_bps
FROM latest_prices p
LEFT JOIN LATERAL (SELECT * FROM pt WHERE pt.symbol = p.symbol AND pt.time <= p.time
                   ORDER BY pt.time DESC, pt.trade_id DESC LIMIT 1) m ON true
