(SELECT DISTINCT topic, partition_id, log_offset, record_ts FROM update_log)
UNION ALL (SELECT DISTINCT topic, partition_id, log_offset, record_ts FROM profile_log)
