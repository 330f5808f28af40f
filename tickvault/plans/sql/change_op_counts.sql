-- Distinct messages and deliveries per topic and kind.
WITH c AS (
  SELECT topic, partition, "offset", value, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt FROM change_messages
), k AS (
  SELECT topic, partition, "offset",
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN NOT coalesce(json_type(txt) = 'OBJECT', false) THEN 'malformed'
              WHEN json_type(txt, '$.op') IS NULL OR json_type(txt, '$.op') = 'NULL' THEN 'no_op'
              ELSE txt ->> '$.op' END AS kind
  FROM c
)
SELECT topic, kind, count(DISTINCT (partition, "offset")) AS messages, count(*) AS deliveries
FROM k GROUP BY topic, kind
