-- uses: valid_entries
WITH written AS (
    SELECT arrival, list_name, entry_no,
           [regexp_replace(strftime(timezone('UTC', moment), '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z')
            FOR moment IN [valid_from, valid_to]] AS stamps,
           json_object('start', stamps[1], 'end', stamps[2], 'element',
                       CASE WHEN NOT has_element THEN NULL
                            WHEN list_name = 'names' THEN json_object('firstName', a, 'lastName', b)
                            WHEN list_name = 'emails' THEN json_object('type', a, 'email', b)
                            ELSE json_object('type', a, 'phoneNumber', b) END) AS entry
    FROM valid_entries
)
SELECT topic, partition_id, log_offset, record_key,
       json_object('$type', 'example.crm.domain.Customer360', 'customerId', customer_id,
                   'name', CASE WHEN current_name IS NOT NULL THEN
                           json_object('firstName', current_name.first_name, 'lastName', current_name.last_name) END,
                   'names', coalesce(list(entry ORDER BY entry_no) FILTER (list_name = 'names'), []),
                   'emails', coalesce(list(entry ORDER BY entry_no) FILTER (list_name = 'emails'), []),
                   'phones', coalesce(list(entry ORDER BY entry_no) FILTER (list_name = 'phones'), []))::VARCHAR AS payload
FROM decoded_documents LEFT JOIN written USING (arrival) WHERE reason IS NULL
GROUP BY topic, partition_id, log_offset, record_key, customer_id, current_name
