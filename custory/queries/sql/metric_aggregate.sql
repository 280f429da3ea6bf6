-- uses: readings
SELECT metric_name,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN map_entries(labels)
                                 IF e.key NOT IN ('instance', 'thread_id')], ','), '') AS group_labels,
       tick, count(*) AS series_count, sum(value) AS total, avg(value) AS mean, min(value) AS lowest, max(value) AS highest
FROM readings WHERE second % 15 = 0 GROUP BY 1, 2, 3
