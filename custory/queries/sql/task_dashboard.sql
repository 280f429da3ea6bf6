-- uses: readings
SELECT tick, cluster_id, task_id, avg(value) FILTER (figure = 'process_latency_avg') / 1e6 AS latency_ms,
       avg(value) FILTER (figure = 'process_rate') AS process_rate,
       sum(value) FILTER (figure = 'process_total') AS process_total,
       avg(value) FILTER (figure = 'record_lateness_avg') AS lateness_ms,
       sum(value) FILTER (figure = 'dropped_records_total') AS dropped_total
FROM (SELECT *, regexp_extract(metric_name, '^stream_task_metrics_(.*)$', 1) AS figure FROM readings)
WHERE second % 2 = 0 AND contains(task_id, '_')
  AND (figure IN ('process_rate', 'process_total', 'dropped_records_total')
       OR figure IN ('process_latency_avg', 'record_lateness_avg') AND value > 0)
GROUP BY 1, 2, 3
