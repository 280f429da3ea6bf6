-- uses: readings
SELECT tick, cluster_id, coalesce(labels['record_cache_id'], '') AS record_cache_id,
       avg(value) FILTER (metric = 'hit-ratio-min') AS hit_ratio_min,
       avg(value) FILTER (metric = 'hit-ratio-avg') AS hit_ratio_avg,
       avg(value) FILTER (metric = 'hit-ratio-max') AS hit_ratio_max
FROM readings
WHERE metric_name = 'stream_record_cache_metrics' AND second % 2 = 0 AND contains(task_id, '_')
  AND metric IN ('hit-ratio-min', 'hit-ratio-avg', 'hit-ratio-max')
GROUP BY 1, 2, 3
