-- Volume-weighted average price per symbol and 30-minute bucket.
WITH t AS (
  SELECT symbol, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
)
SELECT symbol, make_timestamp(us - (us % 1800000000)) AS open_time,
       CASE WHEN sum(qty) <> 0 THEN sum(price * qty) / sum(qty) END AS vwap,
       sum(qty) AS volume, count(*) AS num_trades
FROM t WHERE price IS NOT NULL AND qty IS NOT NULL
GROUP BY symbol, us - (us % 1800000000)
