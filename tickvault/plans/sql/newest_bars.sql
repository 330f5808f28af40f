-- Newest ten final bars of each symbol.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1)
SELECT symbol, open_time, open_price, high_price, low_price, close_price, volume, close_time,
       num_trades, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rank FROM f)
WHERE rank <= 10
