-- Daily realised volatility from non-null 30-minute log returns.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1),
r AS (
  SELECT a.symbol, a.open_time,
         CASE WHEN a.close_price > 0 AND b.close_price > 0 THEN ln(a.close_price / b.close_price) END AS lr
  FROM f a LEFT JOIN f b ON a.symbol = b.symbol AND epoch_us(b.open_time) = epoch_us(a.open_time) - 1800000000
)
SELECT symbol, make_timestamp(epoch_us(open_time) - epoch_us(open_time) % 86400000000)::DATE AS day,
       count(*) AS returns, sqrt(sum(lr * lr)) AS realized_vol
FROM r WHERE lr IS NOT NULL GROUP BY 1, 2
