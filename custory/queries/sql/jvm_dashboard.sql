-- uses: readings, rates
SELECT tick, cluster_id, instance,
       sum(value) FILTER (metric_name = 'process_cpu_seconds_total') AS cpu_rate,
       sum(value) FILTER (metric_name = 'jvm_gc_collection_seconds_sum') AS gc_share,
       sum(value) FILTER (metric_name = 'jvm_memory_bytes_used') AS memory_bytes,
       sum(value) FILTER (metric_name = 'jvm_threads_current') AS threads
FROM (SELECT second, tick, cluster_id, instance, metric_name, value FROM readings
      WHERE metric_name IN ('jvm_memory_bytes_used', 'jvm_threads_current')
      UNION ALL
      SELECT second, tick, cluster_id, instance, metric_name, rate FROM rates
      WHERE metric_name IN ('process_cpu_seconds_total', 'jvm_gc_collection_seconds_sum'))
WHERE second % 15 = 0 GROUP BY 1, 2, 3
