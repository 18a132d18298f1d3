WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log WHERE topic = 'counts.changelog'),
l AS (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn FROM r WHERE key IS NOT NULL)
SELECT topic, partition, key, "offset", value, "timestamp" FROM l WHERE rn = 1 AND value IS NOT NULL
