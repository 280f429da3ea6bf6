-- uses: contacts
WITH RECURSIVE reached(record_key, hops, nearest_flagged) USING KEY (record_key) AS (
    SELECT DISTINCT record_key, 0::BIGINT, record_key FROM keyed
    WHERE record_key IN (SELECT unnest([key_a, key_b]) FROM alert_reviews WHERE verdict = 'abuse')
    UNION ALL
    SELECT there.record_key, min(hops) + 1, min(nearest_flagged)
    FROM reached JOIN contacts AS here USING (record_key) JOIN contacts AS there USING (contact)
    WHERE there.record_key NOT IN (SELECT record_key FROM recurring.reached)
    GROUP BY there.record_key
)
SELECT * FROM reached
