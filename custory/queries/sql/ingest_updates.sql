-- uses: judged_requests
SELECT request_id, route[2:] || 's' AS topic, customer_id AS record_key,
       json_object(
           '$type', 'example.crm.event.' || upper(route[2]) || route[3:] || 'Updated', 'customerId', customer_id,
           route[2:], CASE WHEN route = '/name' AND person IS NOT NULL
                           THEN json_object('firstName', person.first_name, 'lastName', person.last_name)
                           WHEN route = '/email' AND email IS NOT NULL
                           THEN json_object('type', email.email_type, 'email', email.address)
                           WHEN route = '/phone' AND phone IS NOT NULL
                           THEN json_object('type', phone.phone_type, 'phoneNumber', phone.phone_number) END,
           'timestamp', regexp_replace(strftime(timezone('UTC', payload_ts), '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z')
       )::VARCHAR AS payload
FROM judged_requests WHERE status = 'accepted'
