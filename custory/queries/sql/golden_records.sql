-- uses: contacts
WITH RECURSIVE full_names AS (
    SELECT record_key,
           [translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN arg_max([person.first_name, person.last_name], seq)] AS full_name
    FROM keyed WHERE kind = 'name' GROUP BY record_key
), named AS (
    SELECT * FROM contacts JOIN full_names USING (record_key) WHERE full_name[1] <> '' AND full_name[2] <> ''
), reached(record_key, source) AS (
    SELECT DISTINCT record_key, record_key FROM keyed
    UNION
    SELECT there.record_key, source
    FROM reached JOIN named AS here USING (record_key) JOIN named AS there USING (contact, full_name)
)
SELECT master_key, count(DISTINCT record_key) AS account_count,
       arg_max(person.first_name, seq) FILTER (kind = 'name') AS first_name,
       arg_max(person.last_name, seq) FILTER (kind = 'name') AS last_name,
       arg_max(email.address, seq) FILTER (kind = 'email') AS address,
       arg_max(phone.phone_number, seq) FILTER (kind = 'phone') AS phone_number
FROM keyed JOIN (SELECT record_key, min(source) AS master_key FROM reached GROUP BY record_key) USING (record_key)
GROUP BY master_key
