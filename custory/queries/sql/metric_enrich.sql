-- uses: readings
SELECT metric_name, label_text, tick, application_id, value * factor AS product
FROM readings
JOIN (SELECT second, cluster_id, instance, min(labels['application_id']) AS application_id, min(value) AS factor
      FROM readings WHERE metric_name = 'stream_info' AND labels['application_id'] IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) = 1) USING (second, cluster_id, instance)
WHERE regexp_full_match(metric_name, 'stream_thread_metrics_(commit|poll|process)_total') AND second % 2 = 0
