-- 20-bar simple moving average over present final bars.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1)
SELECT symbol, open_time, close_price,
       CASE WHEN count(*) OVER w = 20 AND count(close_price) OVER w = 20 THEN avg(close_price) OVER w END AS sma_20
FROM f
WINDOW w AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
