-- uses: log_updates
SELECT record_key, any_value(id) AS customer_id,
       arg_max_null(person, arrival) FILTER (kind = 'name') AS current_name,
       coalesce(list({valid_from: event_time, valid_to: valid_to, element: person} ORDER BY arrival)
                FILTER (kind = 'name'), []) AS names,
       coalesce(list({valid_from: event_time, valid_to: valid_to, element: email} ORDER BY arrival)
                FILTER (kind = 'email'), []) AS emails,
       coalesce(list({valid_from: event_time, valid_to: valid_to, element: phone} ORDER BY arrival)
                FILTER (kind = 'phone'), []) AS phones
FROM log_updates GROUP BY record_key
