WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, octet_length(value) AS len FROM topic_log),
h AS (SELECT topic, len, count(*) AS n FROM r WHERE len IS NOT NULL GROUP BY topic, len),
c AS (SELECT *, sum(n) OVER (PARTITION BY topic ORDER BY len) AS cum, sum(n) OVER (PARTITION BY topic) AS tot FROM h),
p AS (SELECT topic, min(len) FILTER (WHERE cum >= 0.5 * tot) AS p50_bytes,
             min(len) FILTER (WHERE cum >= 0.99 * tot) AS p99_bytes FROM c GROUP BY topic)
SELECT r.topic, count(*) AS records, count(*) FILTER (WHERE len IS NULL) AS null_values,
       sum(len) AS total_bytes, max(len) AS max_bytes, avg(len) AS avg_bytes,
       any_value(p.p50_bytes) AS p50_bytes, any_value(p.p99_bytes) AS p99_bytes
FROM r LEFT JOIN p USING (topic) GROUP BY r.topic
