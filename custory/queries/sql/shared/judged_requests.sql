-- uses: update_bodies
SELECT request_id, route, date_trunc('millisecond', received_at) AS event_time, customer_id, person, email, phone, payload_ts,
       CASE WHEN route NOT IN ('/name', '/email', '/phone') THEN 'unknown_route'
            WHEN request_body IS NULL THEN 'null_value'
            WHEN NOT is_strict THEN 'malformed_json'
            WHEN update_bodies.text IS NULL THEN 'not_object'
            WHEN bad_id OR bad_time
                 OR CASE route WHEN '/name' THEN bad_name WHEN '/email' THEN bad_email ELSE bad_phone END
            THEN 'bad_field'
            ELSE 'accepted'
       END AS status
FROM (SELECT DISTINCT * FROM update_requests) AS requests
LEFT JOIN json_texts ON json_texts.text = requests.request_body
LEFT JOIN update_bodies ON update_bodies.text = requests.request_body
