-- Five biggest risers and fallers per UTC day from daily candlesticks.
WITH t AS (
  SELECT symbol, trade_id, price, qty, epoch_us(time) AS us
  FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), d AS (
  SELECT symbol, make_timestamp(us - (us % 86400000000))::DATE AS day,
         first(price ORDER BY us, trade_id) AS o, last(price ORDER BY us, trade_id) AS c
  FROM t WHERE price IS NOT NULL AND qty IS NOT NULL
  GROUP BY symbol, us - (us % 86400000000)
), ch AS (SELECT day, symbol, (c / o - 1) * 100 AS change_pct FROM d WHERE o > 0),
r AS (
  SELECT day, 'up' AS direction, row_number() OVER (PARTITION BY day ORDER BY change_pct DESC, symbol) AS rank, symbol, change_pct
  FROM ch WHERE change_pct > 0
  UNION ALL
  SELECT day, 'down', row_number() OVER (PARTITION BY day ORDER BY change_pct ASC, symbol), symbol, change_pct
  FROM ch WHERE change_pct < 0
)
SELECT day, direction, rank::INTEGER AS rank, symbol, change_pct FROM r WHERE rank <= 5
