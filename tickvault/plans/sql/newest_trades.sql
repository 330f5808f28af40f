-- Newest ten first-loaded trades of each symbol.
WITH t AS (
  SELECT * FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
)
SELECT symbol, trade_id, price, qty, time, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC, trade_id DESC) AS rank
  FROM t)
WHERE rank <= 10
