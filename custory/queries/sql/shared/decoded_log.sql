-- uses: update_bodies
SELECT topic, partition_id, log_offset, record_ts, date_trunc('millisecond', record_ts) AS event_time, record_key, payload,
       CASE WHEN payload IS NULL THEN 'null_value'
            WHEN NOT is_strict THEN 'malformed_json'
            WHEN tag IS NULL THEN 'missing_type'
            WHEN tagged IS NULL THEN 'unknown_type'
            WHEN bad_id OR bad_time OR (bad_name AND tagged IN ('name', 'customer'))
                 OR (bad_email AND tagged IN ('email', 'customer')) OR (bad_phone AND tagged IN ('phone', 'customer'))
            THEN 'bad_field'
       END AS reason,
       CASE WHEN reason IS NULL THEN tagged END AS kind,
       CASE WHEN reason IS NULL THEN customer_id END AS customer_id,
       CASE WHEN kind IN ('name', 'customer') THEN person END AS person,
       CASE WHEN kind IN ('email', 'customer') THEN email END AS email,
       CASE WHEN kind IN ('phone', 'customer') THEN phone END AS phone,
       CASE WHEN reason IS NULL THEN payload_ts END AS payload_ts,
       row_number() OVER (ORDER BY log_offset, topic, partition_id) AS arrival
FROM (SELECT *, CASE tag WHEN 'NameUpdated' THEN 'name' WHEN 'EmailUpdated' THEN 'email'
                         WHEN 'PhoneUpdated' THEN 'phone' WHEN 'CustomerUpdated' THEN 'customer' END AS tagged
      FROM (SELECT DISTINCT * FROM update_log) AS log
      LEFT JOIN json_texts ON json_texts.text = log.payload
      LEFT JOIN update_bodies ON update_bodies.text = log.payload)
