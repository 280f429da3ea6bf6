-- uses: current_readings
SELECT * FROM current_readings
JOIN (SELECT instance, min(labels['application_id']) AS application_id FROM current_readings
      WHERE metric_name = 'stream_info' AND labels['application_id'] IS NOT NULL
      GROUP BY instance HAVING count(*) = 1) USING (instance)
WHERE metric_name = 'stream_processor_node_metrics_process_total'
