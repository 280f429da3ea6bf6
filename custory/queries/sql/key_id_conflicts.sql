-- uses: keyed
SELECT record_key, customer_id,
       count(*) OVER (PARTITION BY record_key) AS ids_of_key, count(*) OVER (PARTITION BY customer_id) AS keys_of_id,
       count(*) AS update_count, min(seq) AS first_seq,
       min(seq) = min(min(seq)) OVER (PARTITION BY record_key) AS is_profile_id
FROM keyed WHERE customer_id IS NOT NULL GROUP BY record_key, customer_id
QUALIFY ids_of_key > 1 OR keys_of_id > 1
