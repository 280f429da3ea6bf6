-- uses: samples
SELECT metric_name, label_text, ts,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(relabelled)) IF e.value <> ''], ','),
                '') AS new_label_text,
       value AS sample_value
FROM (SELECT *, map_concat(
          labels,
          if(contains(task_id, '_'), MAP {'subtopology': regexp_extract(task_id, '(?s)^(.*)_', 1),
                                          'task_partition': string_split(task_id, '_')[-1]}, MAP {}),
          if(contains(instance, ':'), MAP {'instance': regexp_extract(instance, '(?s)^(.*):', 1)}, MAP {})) AS relabelled
      FROM samples)
