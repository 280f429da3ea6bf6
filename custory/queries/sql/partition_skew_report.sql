SELECT topic, partition_id, sum(records)::BIGINT AS record_count,
       sum(records) / sum(sum(records)) OVER (PARTITION BY topic) AS topic_share,
       coalesce(sum(bytes), 0)::BIGINT AS payload_bytes, count(record_key) AS key_count,
       first(record_key ORDER BY records DESC, record_key) FILTER (record_key IS NOT NULL) AS top_key,
       coalesce(max(records) FILTER (record_key IS NOT NULL), 0) AS top_key_records
FROM (SELECT topic, partition_id, record_key, count(*) AS records, sum(strlen(payload)) AS bytes
      FROM (SELECT DISTINCT * FROM update_log) GROUP BY ALL)
GROUP BY topic, partition_id
