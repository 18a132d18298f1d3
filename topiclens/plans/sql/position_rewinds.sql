WITH c AS (SELECT DISTINCT group_id, topic, partition, commit_ts, committed_offset FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_offset FROM l WHERE committed_offset < previous_offset
