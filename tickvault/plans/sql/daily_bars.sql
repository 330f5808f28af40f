-- UTC-day candlesticks from first loads of priced trades.
WITH t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
)
SELECT symbol, make_timestamp(us - (us % 86400000000))::DATE AS day,
       first(price ORDER BY us, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY us, trade_id) AS close_price,
       sum(qty) AS volume, count(*) AS num_trades
FROM t WHERE price IS NOT NULL AND qty IS NOT NULL
GROUP BY symbol, us - (us % 86400000000)
