-- uses: readings
SELECT tick, cluster_id,
       sum(value) FILTER (figure = 'avg') AS sum_of_avg, avg(value) FILTER (figure = 'avg') AS mean_of_avg,
       min(value) FILTER (figure = 'min') AS lowest, avg(value) FILTER (figure = 'min') AS mean_of_min,
       max(value) FILTER (figure = 'max') AS highest, avg(value) FILTER (figure = 'max') AS mean_of_max
FROM (SELECT *, regexp_extract(metric_name, '^stream_processor_node_metrics_record_e2e_latency_(.*)$', 1) AS figure
      FROM readings)
WHERE figure IN ('avg', 'min', 'max') AND value >= 0 AND contains(task_id, '_') GROUP BY 1, 2
