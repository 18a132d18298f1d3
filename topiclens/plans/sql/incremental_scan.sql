WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", "timestamp", timestamp_type
           FROM topic_log WHERE topic IN ('lines.raw', 'messages.numbered')),
p AS (SELECT topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
      FROM (SELECT DISTINCT * FROM offset_commits) WHERE group_id = 'audit-tail' GROUP BY ALL)
SELECT r.* FROM r LEFT JOIN p ON r.topic = p.topic AND r.partition = p.partition
WHERE p.position IS NULL OR r."offset" >= p.position
