-- Undeclared fields of the current rows of every table, with the type that fits their values.
WITH decl(tbl, fields) AS (VALUES
  ('recent_trades', ['id', 'symbol', 'trade_id', 'price', 'qty', 'time']),
  ('order_book', ['id', 'update_id', 'symbol', 'side', 'price', 'quantity', 'captured_at']),
  ('klines', ['id', 'symbol', 'open_time', 'open_price', 'high_price', 'low_price', 'close_price', 'volume', 'close_time',
              'num_trades']),
  ('daily_ticker', ['id', 'symbol', 'open_price', 'high_price', 'low_price', 'last_price', 'volume', 'quote_volume',
                    'open_time', 'close_time', 'first_id', 'last_id', 'count']),
  ('latest_prices', ['id', 'symbol', 'price', 'time'])
), c AS (
  SELECT tbl, fields, "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM change_messages JOIN decl ON topic = 'feedsrv.market.' || tbl
), e AS (
  SELECT tbl, fields, "offset", j ->> '$.op' AS op, json_extract(j, '$.after') AS after,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
         CASE WHEN json_type(j, '$.after') = 'OBJECT'
              THEN CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.after.id' AS BIGINT) END
              ELSE CASE WHEN json_type(j, '$.before.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.before.id' AS BIGINT) END
         END AS id
  FROM c
  WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.op') = 'VARCHAR'
    AND j ->> '$.op' IN ('r', 'c', 'u', 'd')
), w AS (
  SELECT * FROM e WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tbl, id ORDER BY ts_ms DESC NULLS LAST, "offset" DESC) = 1
), f AS (
  SELECT tbl, k AS field, json_type(after, '$."' || k || '"') AS typ
  FROM w, unnest(CASE WHEN json_type(after) = 'OBJECT' THEN json_keys(after) ELSE [] END) u(k)
  WHERE op <> 'd' AND NOT list_contains(fields, k)
)
SELECT tbl AS table_name, field,
       CASE WHEN count(*) FILTER (typ <> 'NULL') = 0 THEN 'string'
            WHEN bool_and(typ IN ('BOOLEAN', 'NULL')) THEN 'boolean'
            WHEN bool_and(typ IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'bigint'
            WHEN bool_and(typ IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) THEN 'double' ELSE 'string' END AS type,
       count(*) FILTER (typ <> 'NULL') AS rows
FROM f GROUP BY tbl, field
