-- uses: decoded_log
SELECT topic, partition_id, log_offset, record_key, kind, customer_id, event_time,
       CASE kind WHEN 'name' THEN person END AS person, CASE kind WHEN 'email' THEN email END AS email,
       CASE kind WHEN 'phone' THEN phone END AS phone
FROM decoded_log WHERE reason IS NULL AND topic IN ('names', 'emails', 'phones')
