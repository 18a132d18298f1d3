WITH r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_log WHERE topic IN ('counts.changelog', 'messages.numbered')),
p AS (SELECT topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
      FROM (SELECT DISTINCT * FROM offset_commits) WHERE group_id = 'replay-adhoc' GROUP BY ALL),
u AS (SELECT r.* FROM r LEFT JOIN p ON r.topic = p.topic AND r.partition = p.partition
      WHERE p.position IS NULL OR r."offset" >= p.position)
SELECT topic, partition, CAST(ceil(count(*) / 50) AS BIGINT) AS rounds, count(*) AS records, max("offset") + 1 AS final_position
FROM u GROUP BY topic, partition
