-- uses: decoded_log, decoded_documents
SELECT 'update_log' AS source_table, topic, partition_id, log_offset, record_ts, reason
FROM decoded_log WHERE reason IS NOT NULL
UNION ALL
SELECT 'profile_log', topic, partition_id, log_offset, record_ts, reason FROM decoded_documents WHERE reason IS NOT NULL
