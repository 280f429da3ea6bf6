-- uses: readings
SELECT tick, cluster_id, coalesce(labels['listener'], '') AS listener,
       sum(value) FILTER (ends_with(metric_name, 'count')) AS connections,
       sum(value) FILTER (ends_with(metric_name, 'rate')) AS creation_rate
FROM readings
WHERE metric_name IN ('socket_server_metrics_connection_count', 'socket_server_metrics_connection_creation_rate')
  AND second % 5 = 0
GROUP BY 1, 2, 3
