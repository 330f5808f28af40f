-- Per table and reason, change-message rows (copies included) that the serving streams drop.
WITH c AS (
  SELECT split_part(topic, '.', -1) AS table_name, value,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM change_messages WHERE topic LIKE 'feedsrv.market.%'
), r AS (
  SELECT table_name,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN NOT coalesce(json_type(j) = 'OBJECT', false)
                   OR json_type(j, '$.op') IS NULL OR json_type(j, '$.op') = 'NULL' THEN 'unparsed'
              WHEN j ->> '$.op' <> 'c' THEN 'not_insert'
              WHEN coalesce(json_type(j, '$.after') <> 'OBJECT', true) THEN 'no_image'
              WHEN coalesce(json_type(j, '$.after.id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_key'
         END AS reason
  FROM c
)
SELECT table_name, reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
