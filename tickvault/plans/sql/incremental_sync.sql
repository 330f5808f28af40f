-- Serving rows newer than the mirror's largest ts_ms whose id the mirror lacks.
WITH w AS (SELECT max(ts_ms) AS w FROM mirror_trades)
SELECT s.* FROM served_trades s, w
WHERE s.id IS NOT NULL AND s.ts_ms IS NOT NULL AND (w.w IS NULL OR s.ts_ms > w.w)
  AND NOT EXISTS (SELECT 1 FROM mirror_trades m WHERE m.id = s.id)
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.ts_ms, s.trade_id NULLS LAST) = 1
