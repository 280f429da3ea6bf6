-- uses: samples
WITH marked AS (
    SELECT *, row_number() OVER in_time AS place,
           [instance, thread_id] IS DISTINCT FROM lag([instance, thread_id]) OVER in_time AS is_start
    FROM samples WHERE metric_name = 'stream_task_metrics_process_total' AND is_finite AND task_id <> ''
    WINDOW in_time AS (PARTITION BY cluster_id, task_id ORDER BY ts, instance, thread_id)
)
SELECT cluster_id, task_id, stint_no, instance, thread_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS samples,
       lag(instance) OVER (PARTITION BY cluster_id, task_id ORDER BY stint_no) AS previous_instance
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY cluster_id, task_id ORDER BY place) AS stint_no FROM marked)
GROUP BY 1, 2, 3, 4, 5
