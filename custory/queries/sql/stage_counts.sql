-- uses: log_updates
WITH numbers AS (
    SELECT digits, count(DISTINCT id) AS holders FROM log_updates WHERE digits IS NOT NULL AND id IS NOT NULL GROUP BY digits
)
SELECT 'read' AS stage, count(*) AS row_count, count(*) - count(record_key) AS null_keys FROM decoded_log
UNION ALL SELECT 'decoded', count(*), count(*) - count(record_key) FROM decoded_log WHERE reason IS NULL
UNION ALL SELECT 'profiles', count(*), count(*) - count(id) FROM (SELECT DISTINCT record_key, id FROM log_updates)
UNION ALL SELECT 'phone_entries', count(*), count(*) - count(id) FROM log_updates WHERE digits IS NOT NULL
UNION ALL SELECT 'numbers', count(*), 0 FROM numbers
UNION ALL SELECT 'alerts', count(*), 0 FROM numbers WHERE holders > 1
