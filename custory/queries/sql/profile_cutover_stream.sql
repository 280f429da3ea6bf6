-- uses: positions, log_updates
WITH marked AS (
    SELECT *, coalesce(log_offset >= committed_offset, true) AS is_new
    FROM log_updates LEFT JOIN (SELECT * FROM positions WHERE group_id = 'profiles') USING (topic, partition_id)
)
SELECT record_key, kind, entry_no, is_new, id AS customer_id, event_time AS valid_from, valid_to,
       person.first_name, person.last_name, coalesce(email.email_type, phone.phone_type) AS contact_type,
       coalesce(email.address, phone.phone_number) AS contact
FROM marked WHERE kind <> 'customer' AND record_key IN (SELECT record_key FROM marked WHERE is_new)
