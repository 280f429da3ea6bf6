-- Typed updates, once each, with the comparable forms of their contacts.
SELECT *,
       date_trunc('millisecond', record_ts) AS event_time,
       CASE WHEN kind = 'phone' THEN regexp_replace(phone.phone_number, '[^0-9]', '', 'g') END AS digits,
       CASE WHEN kind = 'email'
            THEN translate(trim(email.address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       END AS folded_address
FROM (SELECT DISTINCT * FROM customer_updates)
