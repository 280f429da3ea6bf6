-- uses: versions
SELECT seq, record_key, kind, valid_from, valid_to, valid_to IS NULL AS is_current,
       first_name, last_name, contact_type, contact
FROM versions
