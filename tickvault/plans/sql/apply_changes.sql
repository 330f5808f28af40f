-- The trades table folded from its change log: latest event per key, deletes removed.
WITH c AS (
  SELECT partition, "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM change_messages WHERE topic = 'feedsrv.market.recent_trades'
), e AS (
  SELECT partition, "offset", j ->> '$.op' AS op,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
         CASE WHEN json_type(j, '$.after') = 'OBJECT'
              THEN CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.id' AS BIGINT) END
              ELSE CASE WHEN json_type(j, '$.before.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.before.id' AS BIGINT) END
         END AS id,
         CASE WHEN json_type(j, '$.after.symbol') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.after.symbol' END AS symbol,
         CASE WHEN json_type(j, '$.after.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.trade_id' AS BIGINT) END AS trade_id,
         CASE WHEN json_type(j, '$.after.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.price')::DOUBLE END AS price,
         CASE WHEN json_type(j, '$.after.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.qty')::DOUBLE END AS qty,
         CASE WHEN json_type(j, '$.after.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.time' AS BIGINT) END AS time
  FROM c
  WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.op') = 'VARCHAR'
    AND j ->> '$.op' IN ('r', 'c', 'u', 'd')
), w AS (
  SELECT * FROM e WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, "offset" DESC) = 1
)
SELECT id, symbol, trade_id, price, qty, time, op, ts_ms FROM w WHERE op <> 'd'
