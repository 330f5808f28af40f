-- Missing trade-id ranges between consecutive loaded ids of a symbol.
WITH ids AS (SELECT DISTINCT symbol, trade_id FROM recent_trades WHERE trade_id IS NOT NULL),
n AS (SELECT symbol, trade_id AS a, lead(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS b FROM ids)
SELECT symbol, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM n WHERE b - a > 1
