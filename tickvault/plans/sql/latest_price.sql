-- Price of each symbol's last trade at or before 2026-03-09 00:00 UTC.
WITH t AS (
  SELECT symbol, trade_id, price, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
)
SELECT symbol, last(price ORDER BY us, trade_id) AS price,
       TIMESTAMP '2026-03-09 00:00:00' AS time
FROM t
WHERE price IS NOT NULL AND us <= epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00')
GROUP BY symbol
