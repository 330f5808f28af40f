-- Every serving row with its validity: null key, or a repeated key after the first.
SELECT id, trade_id, ts_ms, reason IS NULL AS valid, reason FROM (
  SELECT id, trade_id, ts_ms,
         CASE WHEN id IS NULL THEN 'null_key'
              WHEN row_number() OVER (PARTITION BY id ORDER BY ts_ms NULLS LAST, trade_id NULLS LAST) > 1 THEN 'duplicate_key'
         END AS reason
  FROM served_trades)
