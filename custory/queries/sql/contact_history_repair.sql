-- uses: keyed
WITH given AS (
    SELECT record_key, kind, record_ts, seq, coalesce(digits, folded_address) AS contact,
           translate(trim(coalesce(CASE kind WHEN 'email' THEN email.email_type ELSE phone.phone_type END, ''), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact_type
    FROM keyed WHERE contact IS NOT NULL
), marked AS (
    SELECT *, contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY record_key, kind, contact_type
                                                          ORDER BY record_ts, seq) AS is_start
    FROM given
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY record_key, kind, contact_type
                                               ORDER BY record_ts, seq) AS entry_no
    FROM marked
)
SELECT record_key, kind, contact_type, entry_no, contact, min(record_ts) AS valid_from,
       lead(min(record_ts)) OVER (PARTITION BY record_key, kind, contact_type ORDER BY entry_no) AS valid_to,
       count(*) AS update_count
FROM numbered GROUP BY 1, 2, 3, 4, 5
