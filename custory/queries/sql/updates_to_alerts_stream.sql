-- uses: log_updates
SELECT digits AS phone, list(id ORDER BY since, id) AS customer_ids, count(*) AS holder_count
FROM (SELECT digits, id, min(event_time) AS since FROM log_updates
      WHERE digits IS NOT NULL AND id IS NOT NULL GROUP BY ALL)
GROUP BY digits HAVING count(*) > 1
