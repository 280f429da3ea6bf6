-- uses: readings
SELECT tick, cluster_id, coalesce(labels['request'], '') AS request,
       regexp_extract(metric_name, '^network_requestmetrics_(50|75|95|99|999)thpercentile$', 1) AS percentile_label,
       instance,
       avg(value) FILTER (name = 'RequestQueueTimeMs') AS request_queue_ms,
       avg(value) FILTER (name = 'LocalTimeMs') AS local_ms,
       avg(value) FILTER (name = 'RemoteTimeMs') AS remote_ms,
       avg(value) FILTER (name = 'ResponseQueueTimeMs') AS response_queue_ms,
       avg(value) FILTER (name = 'ResponseSendTimeMs') AS response_send_ms,
       avg(value) FILTER (name = 'TotalTimeMs') AS total_ms,
       avg(value) FILTER (name = 'RequestBytes') AS request_bytes
FROM readings
WHERE percentile_label <> '' AND second % 5 = 0
  AND regexp_full_match(name, '(RequestQueue|Local|Remote|ResponseQueue|ResponseSend|Total)TimeMs|RequestBytes')
GROUP BY 1, 2, 3, 4, 5
