-- Book levels the change stream inserted: one row per qualifying message row, copies included.
WITH c AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM change_messages WHERE topic = 'feedsrv.market.order_book'
)
SELECT CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.id' AS BIGINT) END AS id,
       CASE WHEN json_type(j, '$.after.update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.update_id' AS BIGINT) END AS update_id,
       CASE WHEN json_type(j, '$.after.symbol') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.after.symbol' END AS symbol,
       CASE WHEN json_type(j, '$.after.side') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.after.side' END AS side,
       CASE WHEN json_type(j, '$.after.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.price')::DOUBLE END AS price,
       CASE WHEN json_type(j, '$.after.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.quantity')::DOUBLE END AS quantity,
       CASE WHEN json_type(j, '$.after.captured_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.captured_at' AS BIGINT) END AS captured_at,
       CASE WHEN json_type(j, '$.source') = 'OBJECT' THEN '{}' END AS source,
       j ->> '$.op' AS op,
       CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
       CASE WHEN json_type(j, '$.transaction') = 'OBJECT' THEN '{}' END AS transaction
FROM c
WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.op') = 'VARCHAR' AND j ->> '$.op' = 'c'
  AND json_type(j, '$.after') = 'OBJECT'
