-- uses: keyed
-- With the default page size of 5000 updates.
SELECT record_key, page_no, page_count, id AS customer_id, current_name,
       coalesce(list({valid_from: event_time, valid_to: valid_to, element: person} ORDER BY seq)
                FILTER (kind = 'name'), []) AS names,
       coalesce(list({valid_from: event_time, valid_to: valid_to, element: email} ORDER BY seq)
                FILTER (kind = 'email'), []) AS emails,
       coalesce(list({valid_from: event_time, valid_to: valid_to, element: phone} ORDER BY seq)
                FILTER (kind = 'phone'), []) AS phones
FROM (SELECT *, (row_number() OVER (PARTITION BY record_key ORDER BY seq) + 4999) // 5000 AS page_no,
             lead(event_time) OVER (PARTITION BY record_key, kind ORDER BY seq) AS valid_to
      FROM keyed)
JOIN (SELECT record_key, (count(*) + 4999) // 5000 AS page_count, arg_min(customer_id, seq) AS id,
             arg_max_null(person, seq) FILTER (kind = 'name') AS current_name
      FROM keyed GROUP BY record_key) USING (record_key)
GROUP BY 1, 2, 3, 4, 5
