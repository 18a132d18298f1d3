WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, key FROM topic_log)
SELECT topic, key, CAST(count(DISTINCT partition) AS INTEGER) AS partitions, count(*) AS records
FROM r WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT partition) > 1
