-- uses: decoded_log
-- The valid keyed records, each with its profile's id and its place in its chain.
SELECT *, arg_min(customer_id, arrival) OVER (PARTITION BY record_key) AS id,
       row_number() OVER chain AS entry_no, lead(event_time) OVER chain AS valid_to,
       CASE WHEN kind = 'phone' THEN regexp_replace(phone.phone_number, '[^0-9]', '', 'g') END AS digits
FROM decoded_log WHERE reason IS NULL AND record_key IS NOT NULL
WINDOW chain AS (PARTITION BY record_key, kind ORDER BY arrival)
