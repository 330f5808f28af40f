-- The trades serving table: per after.id the qualifying insert with the highest (ts_ms, offset).
WITH c AS (
  SELECT "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM change_messages WHERE topic = 'feedsrv.market.recent_trades'
), q AS (
  SELECT "offset", CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.id' AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.after.symbol') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.after.symbol' END AS symbol,
         CASE WHEN json_type(j, '$.after.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.trade_id' AS BIGINT) END AS trade_id,
         CASE WHEN json_type(j, '$.after.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.price')::DOUBLE END AS price,
         CASE WHEN json_type(j, '$.after.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.qty')::DOUBLE END AS qty,
         CASE WHEN json_type(j, '$.after.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.time' AS BIGINT) END AS time,
         CASE WHEN json_type(j, '$.source') = 'OBJECT' THEN '{}' END AS source,
         j ->> '$.op' AS op,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
         CASE WHEN json_type(j, '$.transaction') = 'OBJECT' THEN '{}' END AS transaction
  FROM c
  WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.op') = 'VARCHAR' AND j ->> '$.op' = 'c'
    AND json_type(j, '$.after') = 'OBJECT'
)
SELECT id, symbol, trade_id, price, qty, time, source, op, ts_ms, transaction FROM q
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, "offset" DESC) = 1
