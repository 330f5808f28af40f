-- Daily bars rolled up from final 30-minute bars.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1)
SELECT symbol, make_timestamp(epoch_us(open_time) - epoch_us(open_time) % 86400000000)::DATE AS day,
       first(open_price ORDER BY open_time) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY open_time) AS close_price,
       sum(volume) AS volume, sum(num_trades) AS num_trades, count(*) AS bars
FROM f GROUP BY 1, 2
