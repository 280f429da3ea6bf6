-- uses: current_readings
SELECT * FROM (SELECT instance, sum(value) AS uptime_ms FROM current_readings
               WHERE metric_name = 'java_lang_runtime_uptime' GROUP BY instance)
FULL JOIN (SELECT instance, cluster_id, coalesce(labels['runtime'], '') AS runtime,
                  coalesce(labels['vendor'], '') AS vendor, coalesce(labels['version'], '') AS runtime_version
           FROM current_readings WHERE metric_name = 'jvm_info') USING (instance)
