-- uses: keyed
SELECT seq, record_key, count(*) OVER so_far AS version_no, arg_min(customer_id, seq) OVER so_far AS customer_id,
       count(*) FILTER (kind = 'name') OVER so_far AS name_entries,
       count(*) FILTER (kind = 'email') OVER so_far AS email_entries,
       count(*) FILTER (kind = 'phone') OVER so_far AS phone_entries,
       (max(CASE WHEN kind = 'name' THEN {seq: seq, element: person} END) OVER so_far).element AS person,
       (max(CASE WHEN kind = 'email' THEN {seq: seq, element: email} END) OVER so_far).element AS email,
       (max(CASE WHEN kind = 'phone' THEN {seq: seq, element: phone} END) OVER so_far).element AS phone
FROM keyed WINDOW so_far AS (PARTITION BY record_key ORDER BY seq)
