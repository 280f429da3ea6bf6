-- uses: json_objects
-- What each object holds if it is read as an update, and which of its parts are misshapen.
SELECT text,
       CASE WHEN json_type(members['$type']) = 'VARCHAR' THEN string_split(members['$type'] ->> '$', '.')[-1] END AS tag,
       members['customerId'] ->> '$' AS customer_id,
       CASE WHEN json_type(n) = 'OBJECT' THEN {first_name: n ->> 'firstName', last_name: n ->> 'lastName'} END AS person,
       CASE WHEN json_type(e) = 'OBJECT' THEN {email_type: e ->> 'type', address: e ->> 'email'} END AS email,
       CASE WHEN json_type(p) = 'OBJECT' THEN {phone_type: p ->> 'type', phone_number: p ->> 'phoneNumber'} END AS phone,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(regexp_replace(stamp, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
       END AS payload_ts,
       coalesce(json_type(members['customerId']) IN ('OBJECT', 'ARRAY'), false) AS bad_id,
       stamp IS NOT NULL AND payload_ts IS NULL AS bad_time,
       coalesce(json_type(n) NOT IN ('OBJECT', 'NULL')
                OR json_type(n, ['$.firstName', '$.lastName']) && ['OBJECT', 'ARRAY'], false) AS bad_name,
       coalesce(json_type(e) NOT IN ('OBJECT', 'NULL')
                OR json_type(e, ['$.type', '$.email']) && ['OBJECT', 'ARRAY'], false) AS bad_email,
       coalesce(json_type(p) NOT IN ('OBJECT', 'NULL')
                OR json_type(p, ['$.type', '$.phoneNumber']) && ['OBJECT', 'ARRAY'], false) AS bad_phone
FROM (SELECT *, members['name'] AS n, members['email'] AS e, members['phone'] AS p, members['timestamp'] ->> '$' AS stamp
      FROM json_objects)
