WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
SELECT topic, key, value, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r WHERE value IS NOT NULL GROUP BY topic, key, value HAVING count(*) > 1
