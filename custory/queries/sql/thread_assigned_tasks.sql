-- uses: running_nodes
SELECT cluster_id, application_id, instance, thread_id, list_sort(list(DISTINCT task_id)) AS task_ids
FROM running_nodes WHERE regexp_full_match(task_id, '(?s)[0-9]+_.+') GROUP BY 1, 2, 3, 4
