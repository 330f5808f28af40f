-- Log return of each final bar against the bar opening 30 minutes earlier.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1)
SELECT a.symbol, a.open_time, a.close_price,
       CASE WHEN a.close_price > 0 AND b.close_price > 0 THEN ln(a.close_price / b.close_price) END AS log_return
FROM f a LEFT JOIN f b ON a.symbol = b.symbol AND epoch_us(b.open_time) = epoch_us(a.open_time) - 1800000000
