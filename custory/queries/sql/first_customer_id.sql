-- uses: keyed
SELECT record_key, arg_min(customer_id, seq) AS customer_id FROM keyed GROUP BY record_key
