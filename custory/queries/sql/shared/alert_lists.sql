-- uses: key_ids
SELECT phone, list(id ORDER BY since, id) AS customer_ids, count(*) AS holder_count
FROM (SELECT digits AS phone, id, min(event_time) AS since
      FROM keyed JOIN key_ids USING (record_key) WHERE digits IS NOT NULL GROUP BY digits, id)
GROUP BY phone HAVING count(*) > 1
