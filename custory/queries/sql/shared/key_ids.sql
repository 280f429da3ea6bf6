-- uses: keyed
SELECT record_key, arg_min(customer_id, seq) AS id, min(seq) AS id_seq
FROM keyed WHERE customer_id IS NOT NULL GROUP BY record_key
