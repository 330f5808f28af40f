-- Per feed: distinct responses, failed ones, rows the normalisers load and elements they reject.
WITH r AS (SELECT DISTINCT * FROM raw_responses),
feeds(feed) AS (VALUES ('price'), ('ticker'), ('klines'), ('trades'), ('depth')),
ok AS (SELECT feed, CASE WHEN json_valid(body) THEN body END AS j FROM r WHERE status = 200),
counts AS (
  SELECT feed, count(*) AS responses, count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed
  FROM r GROUP BY feed
),
-- price and ticker: the element is the body itself
price AS (
  SELECT count(*) FILTER (WHERE json_type(j) = 'OBJECT'
           AND json_type(j, '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
           AND regexp_full_match(j ->> '$.price', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS good,
         count(*) AS total
  FROM ok WHERE feed = 'price'
),
tk AS (
  SELECT j,
         CASE WHEN json_type(j, '$.openPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.openPrice' END AS a,
         CASE WHEN json_type(j, '$.highPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.highPrice' END AS b,
         CASE WHEN json_type(j, '$.lowPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.lowPrice' END AS c,
         CASE WHEN json_type(j, '$.lastPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.lastPrice' END AS d,
         CASE WHEN json_type(j, '$.volume') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN j ->> '$.volume' END AS e
  FROM ok WHERE feed = 'ticker'
),
ticker AS (
  SELECT count(*) FILTER (WHERE coalesce(json_type(j) = 'OBJECT', false)
           AND (a IS NULL OR regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AND (b IS NULL OR regexp_full_match(b, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           AND (c IS NULL OR regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AND (d IS NULL OR regexp_full_match(d, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
           AND (e IS NULL OR regexp_full_match(e, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) AS good,
         count(*) AS total
  FROM tk
),
-- trades and klines: one element per array entry, one per invalid body
tr_bodies AS (SELECT j FROM ok WHERE feed = 'trades'),
tr_el AS (SELECT unnest(json_extract(j, '$[*]')) AS e FROM tr_bodies WHERE json_type(j) = 'ARRAY'),
trades AS (
  SELECT (SELECT count(*) FROM tr_el WHERE json_type(e) = 'OBJECT'
            AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(e, '$.time') IN ('BIGINT', 'UBIGINT')
            AND json_type(e, '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(e, '$.qty') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            AND regexp_full_match(e ->> '$.price', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(e ->> '$.qty', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS good,
         (SELECT count(*) FROM tr_el) + (SELECT count(*) FROM tr_bodies WHERE coalesce(json_type(j) <> 'ARRAY', true)) AS total
),
kl_bodies AS (SELECT j FROM ok WHERE feed = 'klines'),
kl_el AS (SELECT unnest(json_extract(j, '$[*]')) AS e FROM kl_bodies WHERE json_type(j) = 'ARRAY'),
kl_ok AS (
  SELECT [json_extract_string(e, '$[' || i || ']') FOR i IN range(9)] AS v
  FROM kl_el WHERE json_type(e) = 'ARRAY' AND json_array_length(e) >= 9
),
klines AS (
  SELECT (SELECT count(*) FROM kl_ok WHERE regexp_full_match(v[2], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(v[3], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND regexp_full_match(v[4], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(v[6], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS good,
         (SELECT count(*) FROM kl_el) + (SELECT count(*) FROM kl_bodies WHERE coalesce(json_type(j) <> 'ARRAY', true)) AS total
),
-- depth: one element per level of either side, one per invalid body
dp_bodies AS (SELECT j FROM ok WHERE feed = 'depth'),
dp_el AS (
  SELECT unnest(CASE WHEN json_type(j, '$.bids') = 'ARRAY' THEN json_extract(j, '$.bids[*]') ELSE [] END) AS lv
  FROM dp_bodies WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT unnest(CASE WHEN json_type(j, '$.asks') = 'ARRAY' THEN json_extract(j, '$.asks[*]') ELSE [] END)
  FROM dp_bodies WHERE json_type(j) = 'OBJECT'
),
depth AS (
  SELECT (SELECT count(*) FROM dp_el WHERE json_type(lv) = 'ARRAY' AND json_array_length(lv) >= 2
            AND regexp_full_match(lv ->> '$[0]', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_full_match(lv ->> '$[1]', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS good,
         (SELECT count(*) FROM dp_el) + (SELECT count(*) FROM dp_bodies WHERE coalesce(json_type(j) <> 'OBJECT', true)) AS total
),
loads AS (
  SELECT 'price' AS feed, good, total FROM price UNION ALL SELECT 'ticker', good, total FROM ticker
  UNION ALL SELECT 'klines', good, total FROM klines UNION ALL SELECT 'trades', good, total FROM trades
  UNION ALL SELECT 'depth', good, total FROM depth
)
SELECT f.feed, coalesce(c.responses, 0) AS responses, coalesce(c.failed, 0) AS failed,
       coalesce(l.good, 0) AS rows_written, coalesce(l.total - l.good, 0) AS rows_rejected
FROM feeds f LEFT JOIN counts c USING (feed) LEFT JOIN loads l USING (feed)
