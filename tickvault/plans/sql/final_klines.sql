-- Latest load (highest id) of every polled bar, with its number of loads.
SELECT id, symbol, open_time, open_price, high_price, low_price, close_price, volume,
       close_time, num_trades, versions
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) AS rn,
             count(*) OVER (PARTITION BY symbol, open_time) AS versions FROM klines)
WHERE rn = 1
