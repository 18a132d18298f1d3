WITH c AS (SELECT DISTINCT * FROM offset_commits),
p AS (SELECT group_id, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
      FROM c GROUP BY ALL),
r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_log),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM r GROUP BY ALL)
SELECT p.group_id, p.topic, p.partition, p.position, e.end_offset, e.end_offset - p.position AS lag,
       (SELECT count(*) FROM r WHERE r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.position) AS pending
FROM p LEFT JOIN e ON p.topic = e.topic AND p.partition = e.partition
