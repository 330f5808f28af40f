-- Final polled bars against bars rebuilt from trades.
WITH f AS (SELECT * FROM klines QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1),
t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), b AS (
  SELECT symbol, make_timestamp(us - us % 1800000000) AS open_time,
         first(price ORDER BY us, trade_id) AS o, max(price) AS h, min(price) AS l,
         last(price ORDER BY us, trade_id) AS c, sum(qty) AS v, count(*) AS n
  FROM t WHERE price IS NOT NULL AND qty IS NOT NULL GROUP BY symbol, us - us % 1800000000
)
SELECT coalesce(f.symbol, b.symbol) AS symbol, coalesce(f.open_time, b.open_time) AS open_time,
       CASE WHEN b.symbol IS NULL THEN 'only_klines' WHEN f.symbol IS NULL THEN 'only_trades'
            WHEN f.open_price = b.o AND f.high_price = b.h AND f.low_price = b.l AND f.close_price = b.c
                 AND f.num_trades = b.n AND abs(f.volume - b.v) <= 1e-9 * greatest(abs(f.volume), abs(b.v))
            THEN 'match' ELSE 'differ' END AS status,
       f.close_price AS kline_close, b.c AS trade_close, f.volume AS kline_volume, b.v AS trade_volume,
       f.num_trades AS kline_trades, b.n AS trade_trades
FROM f FULL OUTER JOIN b ON f.symbol = b.symbol AND f.open_time = b.open_time
