-- Messages delivered in more than one row.
SELECT topic, partition, "offset", count(*) AS deliveries
FROM change_messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
