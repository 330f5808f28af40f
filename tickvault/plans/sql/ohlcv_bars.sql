-- 30-minute candlesticks from first loads of priced trades, in (time, trade_id) order.
WITH t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), p AS (
  SELECT *, us - (us % 1800000000) AS b FROM t WHERE price IS NOT NULL AND qty IS NOT NULL
)
SELECT symbol, make_timestamp(b) AS open_time,
       first(price ORDER BY us, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY us, trade_id) AS close_price,
       sum(qty) AS volume, make_timestamp(b + 1800000000 - 1000) AS close_time,
       count(*) AS num_trades
FROM p GROUP BY symbol, b
