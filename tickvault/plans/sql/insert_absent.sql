-- Serving rows (first per id by ts_ms, trade_id) whose id the mirror lacks.
SELECT * FROM served_trades s
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mirror_trades m WHERE m.id = s.id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms NULLS LAST, trade_id NULLS LAST) = 1
