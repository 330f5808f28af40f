-- Holes between consecutive distinct offsets of each topic partition.
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM change_messages),
n AS (SELECT topic, partition, "offset" AS a, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS b FROM o)
SELECT topic, partition, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM n WHERE b - a > 1
