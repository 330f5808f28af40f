-- Bursts of trading separated by more than 60 seconds without a trade.
WITH t AS (
  SELECT symbol, trade_id, time, qty FROM recent_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
), g AS (
  SELECT *, lag(time) OVER (PARTITION BY symbol ORDER BY time, trade_id) AS prev FROM t
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(time) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY symbol ORDER BY time, trade_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM g
)
SELECT symbol, min(time) AS start_time, max(time) AS end_time, count(*) AS trades,
       coalesce(sum(qty), 0.0) AS volume
FROM s GROUP BY symbol, burst
