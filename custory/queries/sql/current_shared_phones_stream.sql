-- uses: keyed
SELECT phone, list(record_key ORDER BY record_key) AS record_keys, count(*) AS holder_count
FROM (SELECT record_key, arg_max_null(digits, seq) AS phone FROM keyed WHERE kind = 'phone' GROUP BY record_key)
WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
