-- Messages that reached the broker more than five minutes after capture.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt
  FROM change_messages WHERE value IS NOT NULL
), l AS (
  SELECT topic, partition, "offset", timestamp, txt, (txt ->> '$.ts_ms')::BIGINT AS ts_ms
  FROM m
  WHERE coalesce(json_type(txt) = 'OBJECT', false) AND json_type(txt, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
)
SELECT topic, partition, "offset",
       CASE WHEN json_type(txt, '$.op') = 'VARCHAR' THEN txt ->> '$.op' END AS op,
       ts_ms, timestamp, epoch_us(timestamp) // 1000 - ts_ms AS lag_ms
FROM l WHERE epoch_us(timestamp) // 1000 - ts_ms > 300000
