-- uses: log_updates
SELECT record_key, kind, entry_no, id AS customer_id, event_time AS valid_from, valid_to,
       person IS NOT NULL OR email IS NOT NULL OR phone IS NOT NULL AS has_element, person.first_name, person.last_name,
       coalesce(email.email_type, phone.phone_type) AS contact_type,
       coalesce(email.address, phone.phone_number) AS contact
FROM log_updates WHERE kind <> 'customer'
UNION ALL BY NAME
SELECT record_key, 'none' AS kind, 0 AS entry_no, any_value(id) AS customer_id
FROM log_updates GROUP BY record_key HAVING bool_and(log_updates.kind = 'customer')
