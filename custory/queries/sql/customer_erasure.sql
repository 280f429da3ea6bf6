SELECT record_key, erased_until, count(payload) FILTER (record_ts <= erased_until) AS removed_count,
       count(payload) FILTER (record_ts > erased_until) AS kept_count
FROM (SELECT DISTINCT * FROM update_log)
JOIN (SELECT record_key, max(record_ts) AS erased_until FROM update_log WHERE payload IS NULL GROUP BY record_key)
USING (record_key)
GROUP BY ALL
