-- uses: decoded_log
SELECT topic, partition_id, log_offset, record_key, reason, kind, customer_id, person, email, phone, payload_ts
FROM decoded_log
