-- uses: readings
SELECT *, row_number() OVER (PARTITION BY tick, metric
                             ORDER BY round(total, 6) DESC, cluster_id, store_type, state_id) AS place
FROM (SELECT tick, metric, cluster_id, coalesce(labels['store_type'], '') AS store_type,
             coalesce(labels['state_id'], '') AS state_id, sum(value) AS total
      FROM readings
      WHERE metric_name = 'stream_state_metrics' AND second % 2 = 0 AND value > 0 AND contains(task_id, '_')
      GROUP BY 1, 2, 3, 4, 5)
