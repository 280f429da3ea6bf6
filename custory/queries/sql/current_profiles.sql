-- uses: keyed
SELECT record_key, arg_min(customer_id, seq) AS customer_id,
       arg_max_null(person.first_name, seq) FILTER (kind = 'name') AS first_name,
       arg_max_null(person.last_name, seq) FILTER (kind = 'name') AS last_name,
       arg_max_null(email.address, seq) FILTER (kind = 'email') AS address,
       arg_max_null(phone.phone_number, seq) FILTER (kind = 'phone') AS phone_number,
       count(*) AS update_count
FROM keyed GROUP BY record_key
