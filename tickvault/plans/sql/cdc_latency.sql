-- Capture lag per topic and UTC hour with nearest-rank median and 99th percentile.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS txt
  FROM change_messages WHERE value IS NOT NULL
), l AS (
  SELECT topic, epoch_us(timestamp) - epoch_us(timestamp) % 3600000000 AS h,
         epoch_us(timestamp) // 1000 - (txt ->> '$.ts_ms')::BIGINT AS lag
  FROM m
  WHERE coalesce(json_type(txt) = 'OBJECT', false) AND json_type(txt, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, h ORDER BY lag) AS rn, count(*) OVER (PARTITION BY topic, h) AS n FROM l
)
SELECT topic, make_timestamp(h) AS hour, any_value(n) AS messages,
       min(lag) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
       min(lag) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms,
       max(lag) AS max_ms
FROM r GROUP BY topic, h
