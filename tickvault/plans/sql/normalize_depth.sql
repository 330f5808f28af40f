-- Order-book responses: one row per [price, quantity] pair with side, snapshot id and capture time.
WITH r AS (
  SELECT DISTINCT ON (response_id) symbol, fetched_at, CASE WHEN json_valid(body) THEN body END AS j
  FROM raw_responses WHERE feed = 'depth' AND status = 200
), s AS (
  SELECT symbol, fetched_at, j, side FROM r, (VALUES ('bid', 'bids'), ('ask', 'asks')) x(side, k)
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.' || k) = 'ARRAY'
), e AS (
  SELECT symbol, fetched_at,
         CASE WHEN json_type(j, '$.lastUpdateId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.lastUpdateId' AS BIGINT) END AS update_id,
         side, unnest(CASE side WHEN 'bid' THEN json_extract(j, '$.bids[*]') ELSE json_extract(j, '$.asks[*]') END) AS lv
  FROM s
)
SELECT update_id, symbol, side, (lv ->> '$[0]')::DOUBLE AS price, (lv ->> '$[1]')::DOUBLE AS quantity,
       fetched_at AS captured_at
FROM e
WHERE json_type(lv) = 'ARRAY' AND json_array_length(lv) >= 2
  AND regexp_full_match(lv ->> '$[0]', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(lv ->> '$[1]', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
