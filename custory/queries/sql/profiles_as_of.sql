-- uses: keyed
SELECT as_of, record_key, arg_min(customer_id, seq) AS customer_id,
       arg_max_null(person.first_name, seq) FILTER (kind = 'name') AS first_name,
       arg_max_null(person.last_name, seq) FILTER (kind = 'name') AS last_name,
       arg_max_null(email.address, seq) FILTER (kind = 'email') AS address,
       arg_max_null(phone.phone_number, seq) FILTER (kind = 'phone') AS phone_number
FROM keyed
JOIN (SELECT make_timestamptz(2025, unnest([2, 3, 4]), 1, 0, 0, 0, 'UTC') AS as_of) ON record_ts <= as_of
GROUP BY as_of, record_key
