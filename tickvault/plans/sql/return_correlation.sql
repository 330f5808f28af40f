-- Pearson correlation of 30-minute returns for every pair of symbols with at least 3 common times.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1),
r AS (
  SELECT a.symbol, a.open_time,
         CASE WHEN a.close_price > 0 AND b.close_price > 0 THEN ln(a.close_price / b.close_price) END AS lr
  FROM f a LEFT JOIN f b ON a.symbol = b.symbol AND epoch_us(b.open_time) = epoch_us(a.open_time) - 1800000000
), x AS (SELECT * FROM r WHERE lr IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(a.lr) = max(a.lr) OR min(b.lr) = max(b.lr) THEN NULL ELSE corr(a.lr, b.lr) END AS correlation
FROM x a JOIN x b ON a.open_time = b.open_time AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 3
