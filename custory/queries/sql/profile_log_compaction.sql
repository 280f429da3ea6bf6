SELECT topic, partition_id, record_key, log_offset, record_ts, payload, count(*) OVER slot - 1 AS superseded
FROM (SELECT DISTINCT * FROM profile_log) WHERE record_key IS NOT NULL
WINDOW slot AS (PARTITION BY topic, partition_id, record_key)
QUALIFY log_offset = max(log_offset) OVER slot AND payload IS NOT NULL
