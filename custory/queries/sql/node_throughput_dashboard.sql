-- uses: readings
SELECT *, sum(process_total) OVER (PARTITION BY tick) AS overall_total,
       sum(process_rate) OVER (PARTITION BY tick) AS overall_rate
FROM (SELECT tick, cluster_id, task_id, coalesce(labels['processor_node_id'], '') AS processor_node_id,
             sum(value) FILTER (figure = 'process_total') AS process_total,
             sum(value) FILTER (figure = 'process_rate') AS process_rate,
             sum(value) FILTER (figure = 'record_e2e_latency_avg') AS latency_ms
      FROM (SELECT *, regexp_extract(metric_name, '^stream_processor_node_metrics_(.*)$', 1) AS figure FROM readings)
      WHERE second % 2 = 0 AND contains(task_id, '_')
        AND figure IN ('process_total', 'process_rate', 'record_e2e_latency_avg')
      GROUP BY 1, 2, 3, 4)
