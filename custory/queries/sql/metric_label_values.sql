-- uses: samples
SELECT cluster_id, entry.key AS label_name, list_sort(list(DISTINCT entry.value)) AS label_values, count(*) AS series_count
FROM (SELECT cluster_id, unnest(map_entries(labels)) AS entry
      FROM (SELECT DISTINCT metric_name, labels, cluster_id FROM samples))
GROUP BY 1, 2
