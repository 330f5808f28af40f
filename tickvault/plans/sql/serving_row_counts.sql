-- Qualifying insert messages and distinct serving keys per change topic.
WITH c AS (SELECT topic, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt FROM change_messages WHERE value IS NOT NULL AND topic LIKE 'feedsrv.market.%'),
q AS (
  SELECT topic, (txt ->> '$.after.id')::BIGINT AS id FROM c
  WHERE coalesce(json_type(txt) = 'OBJECT', false) AND json_type(txt, '$.op') = 'VARCHAR' AND txt ->> '$.op' = 'c'
    AND json_type(txt, '$.after') = 'OBJECT' AND json_type(txt, '$.after.id') IN ('BIGINT', 'UBIGINT')
)
SELECT substr(topic, length('feedsrv.market.') + 1) AS table_name, count(*) AS inserts, count(DISTINCT id) AS rows
FROM q GROUP BY topic
