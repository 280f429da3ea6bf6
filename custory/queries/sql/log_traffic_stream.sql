-- uses: decoded_log
SELECT topic, partition_id, to_timestamp(epoch_us(record_ts) // 3600000000 * 3600) AS hour_start,
       count(*) AS record_count, count(reason) AS faulty_count, count(*) - count(record_key) AS null_key_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(log_offset) AS last_offset
FROM decoded_log GROUP BY 1, 2, 3
