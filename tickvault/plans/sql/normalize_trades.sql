-- Recent-trade responses: one typed row per element with id, time and numeric price and qty.
WITH r AS (
  SELECT DISTINCT ON (response_id) symbol, CASE WHEN json_valid(body) THEN body END AS j
  FROM raw_responses WHERE feed = 'trades' AND status = 200
), e AS (
  SELECT symbol, unnest(json_extract(j, '$[*]')) AS e FROM r WHERE json_type(j) = 'ARRAY'
), t AS (
  SELECT symbol,
         CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.id' AS BIGINT) END AS trade_id,
         CASE WHEN json_type(e, '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN e ->> '$.price' END AS p,
         CASE WHEN json_type(e, '$.qty') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN e ->> '$.qty' END AS q,
         CASE WHEN json_type(e, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.time' AS BIGINT) END AS ms
  FROM e WHERE json_type(e) = 'OBJECT'
)
SELECT symbol, trade_id, p::DOUBLE AS price, q::DOUBLE AS qty, make_timestamp(ms * 1000) AS time
FROM t WHERE trade_id IS NOT NULL AND ms IS NOT NULL
  AND regexp_full_match(p, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
