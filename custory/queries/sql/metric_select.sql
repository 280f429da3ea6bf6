-- uses: readings
SELECT CASE WHEN metric_name = 'network_requestchannel_value' AND labels['processor'] IS NULL THEN 'queues'
            WHEN metric_name = 'network_requestmetrics_99thpercentile' AND labels['request'] = 'Produce'
                 AND name LIKE '_%Ms' THEN 'produce_times'
            WHEN metric_name = 'stream_thread_metrics_commit_latency_avg' AND value > 0 THEN 'commit_latency'
            WHEN metric_name = 'stream_thread_metrics_commit_ratio' AND value >= 0 THEN 'commit_ratio'
       END AS selector,
       label_text, tick, value AS reading, ts AS sample_ts
FROM readings WHERE second % 5 = 0 AND selector IS NOT NULL
