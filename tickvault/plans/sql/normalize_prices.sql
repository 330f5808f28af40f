-- Latest-price responses: requested symbol, numeric price text as double, fetch time.
WITH r AS (
  SELECT DISTINCT ON (response_id) symbol, fetched_at,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM raw_responses WHERE feed = 'price' AND status = 200
)
SELECT symbol, (j ->> '$.price')::DOUBLE AS price, fetched_at AS time
FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND regexp_full_match(j ->> '$.price', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
