-- uses: readings
SELECT tick, cluster_id, coalesce(labels['clientSoftwareName'], '') AS software,
       coalesce(labels['clientSoftwareVersion'], '') AS software_version, sum(value) AS connections,
       sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY tick, cluster_id), 0) AS share
FROM readings WHERE metric_name = 'socket_server_metrics_connections' AND second % 5 = 0 GROUP BY 1, 2, 3, 4
