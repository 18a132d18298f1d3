WITH c AS (SELECT DISTINCT group_id, topic, partition, commit_ts, committed_offset, member_id FROM offset_commits),
l AS (SELECT *, lag(member_id) OVER w AS previous_member_id, lag(commit_ts) OVER w AS previous_ts
      FROM c WINDOW w AS (PARTITION BY group_id, topic, partition
                          ORDER BY commit_ts, committed_offset, member_id NULLS FIRST))
SELECT group_id, topic, partition, commit_ts, committed_offset, member_id, previous_member_id
FROM l WHERE previous_ts IS NOT NULL AND member_id IS DISTINCT FROM previous_member_id
