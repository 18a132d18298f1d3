WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", headers FROM topic_log),
h AS (SELECT topic, partition, "offset", unnest(headers) AS h FROM r),
per AS (SELECT topic, partition, "offset", h.key AS header_key, count(*) FILTER (WHERE h.value IS NULL) AS nulls
        FROM h WHERE h IS NOT NULL GROUP BY ALL)
SELECT topic, header_key, count(*) AS records, sum(nulls) AS null_values FROM per GROUP BY topic, header_key
