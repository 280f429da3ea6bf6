-- uses: running_nodes
SELECT cluster_id, application_id, regexp_extract(task_id, '(?s)^(.*)_', 1) AS subtopology,
       list_sort(list(DISTINCT coalesce(labels['processor_node_id'], ''))) AS nodes
FROM running_nodes GROUP BY 1, 2, 3
