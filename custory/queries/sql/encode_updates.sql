-- uses: updates
SELECT seq, topic, record_key,
       '{"$type":"example.crm.event.'
       || CASE kind WHEN 'name' THEN 'Name' WHEN 'email' THEN 'Email' WHEN 'phone' THEN 'Phone'
                    WHEN 'customer' THEN 'Customer' END
       || 'Updated","customerId":' || coalesce(to_json(customer_id), 'null')
       || if(kind IN ('name', 'customer'), ',"name":'
             || if(person IS NULL, 'null', json_object('firstName', person.first_name, 'lastName', person.last_name)), '')
       || if(kind IN ('email', 'customer'), ',"email":'
             || if(email IS NULL, 'null', json_object('type', email.email_type, 'email', email.address)), '')
       || if(kind IN ('phone', 'customer'), ',"phone":'
             || if(phone IS NULL, 'null', json_object('type', phone.phone_type, 'phoneNumber', phone.phone_number)), '')
       || ',"timestamp":'
       || coalesce(regexp_replace(strftime(timezone('UTC', payload_ts), '"%Y-%m-%dT%H:%M:%S.%fZ"'), '(\.000)?000Z', 'Z'),
                   'null')
       || '}' AS payload
FROM updates
