WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT key) AS distinct_keys
FROM r GROUP BY ALL
