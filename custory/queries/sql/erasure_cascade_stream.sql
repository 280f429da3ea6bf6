-- uses: decoded_log
WITH remaining AS (
    SELECT *, arg_min(customer_id, arrival) OVER (PARTITION BY record_key) AS id
    FROM decoded_log AS this
    WHERE reason IS NULL AND record_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM update_log AS request
        WHERE request.payload IS NULL AND request.record_key = this.record_key AND request.record_ts >= this.record_ts)
)
SELECT *, count(*) OVER (PARTITION BY phone) AS holder_count
FROM (SELECT regexp_replace(phone.phone_number, '[^0-9]', '', 'g') AS phone, id AS customer_id, min(event_time) AS held_since
      FROM remaining WHERE kind = 'phone' AND phone.phone_number IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2)
QUALIFY holder_count > 1
