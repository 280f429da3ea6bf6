SELECT topic, coalesce(sum(span), 0)::BIGINT AS messages
FROM (SELECT topic, max(log_offset) + 1 - min(log_offset) FILTER (record_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00') AS span
      FROM (FROM update_log UNION ALL FROM profile_log) GROUP BY topic, partition_id)
GROUP BY topic
