-- uses: keyed
WITH held AS (
    SELECT record_key, digits, record_ts AS since,
           lead(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts, seq) AS until
    FROM keyed WHERE kind = 'phone' QUALIFY digits IS NOT NULL AND until IS DISTINCT FROM since
), levels AS (
    SELECT digits, moment, count(DISTINCT record_key) AS holders
    FROM (SELECT DISTINCT digits, since AS moment FROM held) JOIN held USING (digits)
    WHERE since <= moment AND (until IS NULL OR moment < until) GROUP BY ALL
)
SELECT digits AS phone, holder_count, max(holders) AS peak_holders, first(moment ORDER BY holders DESC, moment) AS peak_at,
       min(moment) FILTER (holders > 1) AS first_shared_at, current_holders
FROM levels
JOIN (SELECT digits, count(DISTINCT record_key) AS holder_count, count(*) FILTER (until IS NULL) AS current_holders
      FROM held GROUP BY digits) USING (digits)
WHERE holder_count > 1 GROUP BY ALL
