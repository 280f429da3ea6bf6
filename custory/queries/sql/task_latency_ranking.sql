-- uses: readings
SELECT tick, cluster_id, task_id, avg(value) AS latency_ms,
       row_number() OVER (PARTITION BY tick ORDER BY round(avg(value), 6), cluster_id, task_id) AS place
FROM readings
WHERE metric_name = 'stream_processor_node_metrics_record_e2e_latency_avg' AND second % 2 = 0 AND value >= 0
  AND contains(task_id, '_')
GROUP BY 1, 2, 3
