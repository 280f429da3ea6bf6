-- uses: valid_entries
SELECT phone, list(customer_id ORDER BY since NULLS LAST, customer_id) AS customer_ids, count(*) AS holder_count
FROM (SELECT digits AS phone, customer_id, min(valid_from) AS since FROM valid_entries
      WHERE digits IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
GROUP BY phone HAVING count(*) > 1
