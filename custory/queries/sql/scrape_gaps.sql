-- uses: samples
SELECT cluster_id, instance, ts AS last_seen, lead(ts) OVER in_time AS next_seen,
       (epoch_us(next_seen) - epoch_us(ts)) / 1e6 AS gap_seconds, lead(uptime) OVER in_time < uptime AS restarted
FROM (SELECT cluster_id, instance, ts, max(value) FILTER (metric_name = 'java_lang_runtime_uptime') AS uptime
      FROM samples WHERE is_finite GROUP BY 1, 2, 3)
WINDOW in_time AS (PARTITION BY cluster_id, instance ORDER BY ts)
QUALIFY gap_seconds > 15
