WITH r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_log),
p AS (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM r)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS size
FROM p WHERE "offset" - prev > 1
