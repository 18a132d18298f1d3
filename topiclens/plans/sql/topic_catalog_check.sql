WITH l AS (SELECT 'log' AS source, topic, partition, count(*) AS rows
           FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_log) GROUP BY ALL),
c AS (SELECT 'commits' AS source, topic, partition, count(*) AS rows FROM offset_commits GROUP BY ALL),
u AS (SELECT * FROM l UNION ALL SELECT * FROM c)
SELECT u.source, u.topic, u.partition, u.rows FROM u LEFT JOIN topic_catalog k ON u.topic = k.topic
WHERE k.topic IS NULL OR u.partition < 0 OR u.partition >= k.partitions
