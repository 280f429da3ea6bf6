-- uses: commits, log_updates
WITH moves AS (
    SELECT group_id, topic, partition_id, log_offset AS stop,
           lag(log_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_id) AS start
    FROM commits WHERE log_offset IS NOT NULL
)
SELECT group_id, record_key, kind, count(*) AS replayed_records, sum(reads - 1)::BIGINT AS extra_entries,
       min(record_ts) AS earliest_ts
FROM (SELECT group_id, record_key, kind, arrival, record_ts, count(*) AS reads
      FROM log_updates JOIN moves USING (topic, partition_id)
      WHERE kind <> 'customer' AND start <= log_offset AND log_offset < stop GROUP BY ALL)
WHERE reads > 1 GROUP BY ALL
