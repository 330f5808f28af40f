-- Advancing, declining and unchanged symbols per UTC day.
WITH t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), d AS (
  SELECT symbol, make_timestamp(us - (us % 86400000000))::DATE AS day,
         first(price ORDER BY us, trade_id) AS o, last(price ORDER BY us, trade_id) AS c
  FROM t WHERE price IS NOT NULL AND qty IS NOT NULL
  GROUP BY symbol, us - (us % 86400000000)
)
SELECT day, count(*) FILTER (WHERE c > o) AS advancing, count(*) FILTER (WHERE c < o) AS declining,
       count(*) FILTER (WHERE c = o) AS unchanged,
       count(*) FILTER (WHERE c > o OR c < o OR c = o) AS symbols
FROM d GROUP BY day
