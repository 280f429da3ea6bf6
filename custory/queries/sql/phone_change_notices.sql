-- uses: keyed
SELECT seq, record_key, record_ts AS changed_at, old_phone, digits AS new_phone,
       last_email.address, last_email.since AS address_since
FROM (SELECT *, lag(digits IGNORE NULLS) OVER in_time AS old_phone,
             lag(CASE WHEN kind = 'email' THEN {address: email.address, since: record_ts} END IGNORE NULLS)
                 OVER in_time AS last_email
      FROM keyed WINDOW in_time AS (PARTITION BY record_key ORDER BY record_ts, seq))
WHERE digits <> old_phone
