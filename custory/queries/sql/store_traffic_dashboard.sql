-- uses: readings
SELECT tick, cluster_id, coalesce(labels['store_type'], '') AS store_type, coalesce(labels['state_id'], '') AS state_id,
       sum(value) FILTER (metric = 'put-rate') AS put_rate,
       sum(value) FILTER (metric IN ('fetch-rate', 'get-rate')) AS read_rate,
       sum(value) FILTER (metric = 'remove-rate') AS remove_rate,
       sum(value) FILTER (metric = 'estimate-num-keys') AS key_estimate
FROM readings
WHERE metric_name = 'stream_state_metrics' AND second % 2 = 0
  AND metric IN ('put-rate', 'fetch-rate', 'get-rate', 'remove-rate', 'estimate-num-keys')
GROUP BY 1, 2, 3, 4
