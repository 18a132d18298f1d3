WITH c AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position,
       max(commit_ts) AS commit_ts, count(*) AS commits
FROM c GROUP BY group_id, topic, partition
