WITH dated AS (
    SELECT topic, partition_id, log_offset, retention_ms,
           retention_ms IS NULL
           OR epoch_us(record_ts) + retention_ms * 1000 >= epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') AS is_fresh
    FROM (SELECT DISTINCT * FROM update_log)
    LEFT JOIN (SELECT topic, try_cast(setting_value AS BIGINT) AS retention_ms FROM topic_settings
               WHERE setting = 'retention.ms' AND regexp_full_match(setting_value, '[0-9]{1,15}')) USING (topic)
)
SELECT topic, partition_id, retention_ms, start_offset, count(*) FILTER (log_offset < start_offset) AS expired_count,
       count(*) FILTER (log_offset >= start_offset) AS kept_count
FROM (SELECT *, coalesce(min(log_offset) FILTER (is_fresh) OVER whole, max(log_offset) OVER whole + 1) AS start_offset
      FROM dated WINDOW whole AS (PARTITION BY topic, partition_id))
GROUP BY ALL
