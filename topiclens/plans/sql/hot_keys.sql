WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key FROM topic_log),
t AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
c AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM c)
SELECT k.topic, CAST(k.rank AS INTEGER) AS rank, k.key, k.records, k.records / t.n AS share
FROM k JOIN t USING (topic) WHERE k.rank <= 10
