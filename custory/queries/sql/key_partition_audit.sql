WITH records AS (
    SELECT DISTINCT * FROM update_log WHERE record_key IS NOT NULL
), homes AS (
    SELECT record_key, list(partition_id ORDER BY partition_id) AS partition_ids,
           first(partition_id ORDER BY held DESC, partition_id) AS home_partition
    FROM (SELECT record_key, partition_id, count(*) AS held FROM records GROUP BY ALL) GROUP BY record_key
)
SELECT record_key, partition_ids, home_partition, count(*) AS stray_records,
       list_sort(list(DISTINCT topic)) AS stray_topics, min(record_ts) AS first_stray_at
FROM records JOIN homes USING (record_key) WHERE partition_id <> home_partition GROUP BY ALL
