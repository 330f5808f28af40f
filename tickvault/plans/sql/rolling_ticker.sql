-- 24-hour rolling ticker at every whole hour h over (h - 24 h, h].
WITH t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), p AS (
  SELECT *, us - (us % 3600000000) + CASE WHEN us % 3600000000 = 0 THEN 0 ELSE 3600000000 END AS e
  FROM t WHERE price IS NOT NULL AND qty IS NOT NULL
), x AS (
  SELECT p.*, e + k * 3600000000 AS h FROM p, range(0, 24) r(k)
)
SELECT symbol, make_timestamp(h) AS window_end,
       first(price ORDER BY us, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY us, trade_id) AS last_price,
       sum(qty) AS volume, count(*) AS count
FROM x GROUP BY symbol, h
