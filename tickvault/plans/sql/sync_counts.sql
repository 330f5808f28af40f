-- Rows read, inserted, skipped and rejected by the trades sync.
WITH s AS (
  SELECT *, id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY ts_ms NULLS LAST, trade_id NULLS LAST) = 1 AS valid,
         EXISTS (SELECT 1 FROM mirror_trades m WHERE m.id = served_trades.id) AS present
  FROM served_trades
)
SELECT 'recent_trades' AS table_name, count(*) AS read,
       count(*) FILTER (WHERE valid AND NOT present) AS inserted,
       count(*) FILTER (WHERE valid AND present) AS skipped,
       count(*) FILTER (WHERE NOT valid) AS rejected
FROM s
