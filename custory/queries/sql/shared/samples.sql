-- One row per series and time, with the labels that most queries use.
SELECT *, coalesce(isfinite(value), false) AS is_finite,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN map_entries(labels)], ','), '') AS label_text,
       coalesce(labels['cluster_id'], '') AS cluster_id, coalesce(labels['instance'], '') AS instance,
       coalesce(labels['thread_id'], '') AS thread_id, coalesce(labels['task_id'], '') AS task_id,
       coalesce(labels['metric'], '') AS metric, coalesce(labels['name'], '') AS name
FROM (SELECT metric_name, map_from_entries(list_sort([e FOR e IN map_entries(labels) IF e.value <> ''])) AS labels, ts,
             max(sample_value) AS value
      FROM metric_samples GROUP BY 1, 2, 3)
