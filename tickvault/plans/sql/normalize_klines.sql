-- Candlestick responses: one typed row per positional array of at least nine elements.
WITH r AS (
  SELECT DISTINCT ON (response_id) symbol, CASE WHEN json_valid(body) THEN body END AS j
  FROM raw_responses WHERE feed = 'klines' AND status = 200
), e AS (
  SELECT symbol, unnest(json_extract(j, '$[*]')) AS e FROM r WHERE json_type(j) = 'ARRAY'
), a AS (
  SELECT symbol, e, [json_extract_string(e, '$[' || i || ']') FOR i IN range(9)] AS v
  FROM e WHERE json_type(e) = 'ARRAY' AND json_array_length(e) >= 9
)
SELECT symbol, make_timestamp(TRY_CAST(v[1] AS BIGINT) * 1000) AS open_time,
       v[2]::DOUBLE AS open_price, v[3]::DOUBLE AS high_price, v[4]::DOUBLE AS low_price,
       v[5]::DOUBLE AS close_price, v[6]::DOUBLE AS volume,
       make_timestamp(TRY_CAST(v[7] AS BIGINT) * 1000) AS close_time, TRY_CAST(v[9] AS BIGINT) AS num_trades
FROM a
WHERE regexp_full_match(v[2], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(v[3], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(v[4], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(v[6], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
