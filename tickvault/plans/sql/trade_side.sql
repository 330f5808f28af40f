-- Each first-loaded priced trade against the mid of the latest snapshot at or before it.
WITH t AS (
  SELECT symbol, trade_id, price, time FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), s AS (
  SELECT symbol, update_id, min(captured_at) AS st,
         (max(price) FILTER (WHERE side = 'bid') + min(price) FILTER (WHERE side = 'ask')) / 2 AS mid
  FROM order_book GROUP BY symbol, update_id
  HAVING count(*) FILTER (WHERE side = 'bid') > 0 AND count(*) FILTER (WHERE side = 'ask') > 0
)
SELECT t.symbol, t.trade_id, t.time, t.price, m.update_id, m.mid,
       CASE WHEN t.price > m.mid THEN 'buy' WHEN t.price < m.mid THEN 'sell' ELSE 'none' END AS side
FROM t
LEFT JOIN LATERAL (SELECT * FROM s WHERE s.symbol = t.symbol AND s.st <= t.time
                   ORDER BY s.st DESC, s.update_id DESC LIMIT 1) m ON true
WHERE t.price IS NOT NULL
