-- uses: commits, both_logs
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_id DESC) AS from_end,
           row_number() OVER (PARTITION BY group_id, topic, partition_id, log_offset ORDER BY commit_id DESC) AS among_equal
    FROM commits
), runs AS (
    SELECT min(commit_id) AS first_commit_id, group_id, topic, partition_id, log_offset AS committed_offset,
           min(committed_at) AS first_seen, max(committed_at) AS last_seen, count(*) AS commit_count,
           min(from_end) = 1 AS is_open
    FROM placed GROUP BY group_id, topic, partition_id, log_offset, from_end - among_equal
)
SELECT first_commit_id, group_id, runs.topic, runs.partition_id, committed_offset, log_offset AS waiting_offset,
       greatest(first_seen, record_ts) AS stalled_since, last_seen, commit_count, is_open
FROM runs ASOF JOIN (SELECT topic, partition_id, log_offset, min(record_ts) AS record_ts FROM both_logs GROUP BY ALL) AS log
     ON runs.topic = log.topic AND runs.partition_id = log.partition_id AND committed_offset <= log_offset
WHERE last_seen > stalled_since + INTERVAL 5 MINUTE
