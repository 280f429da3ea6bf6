-- uses: judged_requests
SELECT digits AS phone, list(customer_id ORDER BY since, customer_id) AS customer_ids, count(*) AS holder_count
FROM (SELECT regexp_replace(phone.phone_number, '[^0-9]', '', 'g') AS digits, customer_id, min(event_time) AS since
      FROM judged_requests
      WHERE status = 'accepted' AND route = '/phone' AND digits IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
GROUP BY digits HAVING count(*) > 1
