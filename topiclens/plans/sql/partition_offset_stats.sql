WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM r GROUP BY topic, partition
