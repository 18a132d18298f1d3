WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp" FROM topic_log),
m AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, partition ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM r)
SELECT topic, partition, "offset", "timestamp", ahead - epoch_us("timestamp") AS lateness_us
FROM m WHERE ahead - epoch_us("timestamp") > 3600000000
