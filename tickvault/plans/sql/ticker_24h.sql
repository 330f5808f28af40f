-- Rolling 24-hour ticker at 2026-03-09 00:00 UTC over first loads of priced trades.
WITH t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), w AS (
  SELECT * FROM t
  WHERE price IS NOT NULL AND qty IS NOT NULL
    AND us > epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - 86400000000
    AND us <= epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00')
)
SELECT symbol,
       first(price ORDER BY us, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY us, trade_id) AS last_price,
       sum(qty) AS volume,
       sum(price::DECIMAL(18, 9) * qty::DECIMAL(18, 9))::DOUBLE AS quote_volume,
       TIMESTAMP '2026-03-08 00:00:00' AS open_time,
       TIMESTAMP '2026-03-09 00:00:00' AS close_time,
       min(trade_id) AS first_id, max(trade_id) AS last_id, count(*) AS count
FROM w GROUP BY symbol
