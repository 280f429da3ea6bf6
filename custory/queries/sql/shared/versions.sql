-- uses: keyed
SELECT seq, record_key, kind, row_number() OVER chain AS entry_no,
       event_time AS valid_from, lead(event_time) OVER chain AS valid_to,
       CASE kind WHEN 'name' THEN person IS NOT NULL WHEN 'email' THEN email IS NOT NULL ELSE phone IS NOT NULL
       END AS has_element,
       CASE kind WHEN 'name' THEN person.first_name END AS first_name,
       CASE kind WHEN 'name' THEN person.last_name END AS last_name,
       CASE kind WHEN 'email' THEN email.email_type WHEN 'phone' THEN phone.phone_type END AS contact_type,
       CASE kind WHEN 'email' THEN email.address WHEN 'phone' THEN phone.phone_number END AS contact
FROM keyed WHERE kind IN ('name', 'email', 'phone')
WINDOW chain AS (PARTITION BY record_key, kind ORDER BY seq)
