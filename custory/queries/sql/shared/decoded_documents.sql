-- uses: update_bodies, document_entries
SELECT log.*, customer_id, person AS current_name,
       row_number() OVER (ORDER BY log_offset, topic, partition_id) AS arrival,
       CASE WHEN payload IS NULL THEN 'null_value'
            WHEN NOT is_strict THEN 'malformed_json'
            WHEN tag IS NULL THEN 'missing_type'
            WHEN tag <> 'Customer360' THEN 'unknown_type'
            WHEN bad_id OR bad_name OR payload IN (SELECT text FROM document_entries WHERE is_bad)
                 OR list_bool_or([json_type(members[name]) NOT IN ('ARRAY', 'NULL')
                                  FOR name IN ['names', 'emails', 'phones']])
            THEN 'bad_field'
       END AS reason
FROM (SELECT DISTINCT * FROM profile_log) AS log
LEFT JOIN json_texts ON json_texts.text = log.payload
LEFT JOIN json_objects ON json_objects.text = log.payload
LEFT JOIN update_bodies ON update_bodies.text = log.payload
