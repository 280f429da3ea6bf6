-- uses: positions, both_logs
WITH known AS (
    SELECT topic, partition_id FROM positions UNION SELECT topic, partition_id FROM both_logs
    UNION SELECT topic, partition_id FROM topic_partitions
)
SELECT group_id, topic, partition_id, committed_offset, committed_at, coalesce(max(log_offset) + 1, 0) AS end_offset,
       greatest(end_offset - coalesce(committed_offset, min(log_offset), 0), 0) AS offset_lag,
       count(DISTINCT log_offset) FILTER (coalesce(log_offset >= committed_offset, true)) AS pending_records,
       min(record_ts) FILTER (coalesce(log_offset >= committed_offset, true)) AS oldest_pending_ts
FROM (SELECT DISTINCT group_id, topic FROM positions) JOIN known USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_id)
LEFT JOIN both_logs USING (topic, partition_id)
GROUP BY group_id, topic, partition_id, committed_offset, committed_at
