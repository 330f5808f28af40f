-- Candlesticks the change stream inserted: one row per qualifying message row, copies included.
WITH c AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM change_messages WHERE topic = 'feedsrv.market.klines'
)
SELECT CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.id' AS BIGINT) END AS id,
       CASE WHEN json_type(j, '$.after.symbol') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.after.symbol' END AS symbol,
       CASE WHEN json_type(j, '$.after.open_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.open_time' AS BIGINT) END AS open_time,
       CASE WHEN json_type(j, '$.after.open_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.open_price')::DOUBLE END AS open_price,
       CASE WHEN json_type(j, '$.after.high_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.high_price')::DOUBLE END AS high_price,
       CASE WHEN json_type(j, '$.after.low_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.low_price')::DOUBLE END AS low_price,
       CASE WHEN json_type(j, '$.after.close_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.close_price')::DOUBLE END AS close_price,
       CASE WHEN json_type(j, '$.after.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.after.volume')::DOUBLE END AS volume,
       CASE WHEN json_type(j, '$.after.close_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.close_time' AS BIGINT) END AS close_time,
       CASE WHEN json_type(j, '$.after.num_trades') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.num_trades' AS INTEGER) END AS num_trades,
       CASE WHEN json_type(j, '$.source') = 'OBJECT' THEN '{}' END AS source,
       j ->> '$.op' AS op,
       CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
       CASE WHEN json_type(j, '$.transaction') = 'OBJECT' THEN '{}' END AS transaction
FROM c
WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.op') = 'VARCHAR' AND j ->> '$.op' = 'c'
  AND json_type(j, '$.after') = 'OBJECT'
