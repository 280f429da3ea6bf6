-- uses: readings
SELECT tick, 'requests' AS panel, cluster_id, '' AS instance, coalesce(labels['request'], '') AS subject,
       sum(value) AS total
FROM readings WHERE metric_name = 'network_requestmetrics_oneminuterate' AND name = 'RequestsPerSec' AND second % 5 = 0
GROUP BY 1, 3, 5
UNION ALL
SELECT tick, 'queues', cluster_id, instance, name, sum(value)
FROM readings WHERE metric_name = 'network_requestchannel_value' AND labels['processor'] IS NULL AND second % 5 = 0
GROUP BY 1, 3, 4, 5
