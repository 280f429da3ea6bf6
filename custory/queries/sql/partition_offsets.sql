SELECT topic, partition_id,
       coalesce(min(log_offset) FILTER (record_ts >= TIMESTAMPTZ '2025-03-31 12:00:00+00'), -1) AS start_offset,
       coalesce(max(log_offset) + 1, 0) AS end_offset
FROM (FROM update_log UNION ALL FROM profile_log) FULL JOIN topic_partitions USING (topic, partition_id)
GROUP BY topic, partition_id
