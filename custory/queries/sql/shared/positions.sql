-- uses: commits
SELECT group_id, topic, partition_id, log_offset AS committed_offset, committed_at FROM commits
QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_id, topic, partition_id)
