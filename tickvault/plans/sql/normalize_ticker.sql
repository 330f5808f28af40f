-- 24-hour ticker responses: one typed row per object body whose present prices and volume are numeric.
WITH r AS (
  SELECT DISTINCT ON (response_id) CASE WHEN json_valid(body) THEN body END AS j
  FROM raw_responses WHERE feed = 'ticker' AND status = 200
), o AS (
  SELECT j,
         CASE WHEN json_type(j, '$.openPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.openPrice' END AS op,
         CASE WHEN json_type(j, '$.highPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.highPrice' END AS hp,
         CASE WHEN json_type(j, '$.lowPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.lowPrice' END AS lp,
         CASE WHEN json_type(j, '$.lastPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.lastPrice' END AS cp,
         CASE WHEN json_type(j, '$.volume') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.volume' END AS vo
  FROM r WHERE json_type(j) = 'OBJECT'
)
SELECT CASE WHEN json_type(j, '$.symbol') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.symbol' END AS symbol,
       op::DOUBLE AS open_price, hp::DOUBLE AS high_price, lp::DOUBLE AS low_price, cp::DOUBLE AS last_price,
       vo::DOUBLE AS volume,
       CASE WHEN json_type(j, '$.quoteVolume') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.quoteVolume' END AS quote_volume,
       make_timestamp(TRY_CAST(CASE WHEN json_type(j, '$.openTime') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.openTime' END AS BIGINT) * 1000) AS open_time,
       make_timestamp(TRY_CAST(CASE WHEN json_type(j, '$.closeTime') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.closeTime' END AS BIGINT) * 1000) AS close_time,
       TRY_CAST(CASE WHEN json_type(j, '$.firstId') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.firstId' END AS BIGINT) AS first_id,
       TRY_CAST(CASE WHEN json_type(j, '$.lastId') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.lastId' END AS BIGINT) AS last_id,
       TRY_CAST(CASE WHEN json_type(j, '$.count') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.count' END AS BIGINT) AS count
FROM o
WHERE (op IS NULL OR regexp_full_match(op, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AND (hp IS NULL OR regexp_full_match(hp, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
  AND (lp IS NULL OR regexp_full_match(lp, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AND (cp IS NULL OR regexp_full_match(cp, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
  AND (vo IS NULL OR regexp_full_match(vo, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
