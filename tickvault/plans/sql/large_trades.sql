-- Trades at or above their symbol's nearest-rank 99th percentile of size.
WITH t AS (
  SELECT * FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), q AS (SELECT * FROM t WHERE qty IS NOT NULL),
r AS (SELECT symbol, qty, row_number() OVER (PARTITION BY symbol ORDER BY qty) AS rn,
             count(*) OVER (PARTITION BY symbol) AS n FROM q),
thr AS (SELECT symbol, min(qty) AS threshold FROM r WHERE rn >= ceil(0.99 * n) GROUP BY symbol)
SELECT q.symbol, trade_id, time, price, qty, threshold
FROM q JOIN thr USING (symbol) WHERE qty >= threshold
