-- uses: key_ids
SELECT joined.phone, row_number() OVER in_order AS holder_no, id AS customer_id,
       first_value(id) OVER in_order AS first_customer_id, seq, record_ts AS alerted_at
FROM (SELECT digits AS phone, id, min(greatest(seq, id_seq)) AS seq FROM keyed JOIN key_ids USING (record_key)
      WHERE digits IS NOT NULL GROUP BY digits, id) AS joined
JOIN keyed USING (seq)
WINDOW in_order AS (PARTITION BY joined.phone ORDER BY seq)
QUALIFY holder_no > 1
