-- uses: contacts
WITH RECURSIVE ties AS (
    SELECT *, (record_key IN (SELECT unnest([key_a, key_b]) FROM alert_reviews WHERE verdict = 'abuse')) IS TRUE AS flagged
    FROM contacts
), scores(step, record_key, flagged, risk) AS (
    SELECT DISTINCT 0, record_key, flagged, flagged::DOUBLE FROM ties
    UNION ALL
    SELECT step + 1, record_key, flagged, 0.15 * flagged::DOUBLE + 0.85 * avg(mean)
    FROM (SELECT step, contact, avg(risk) AS mean FROM scores JOIN ties USING (record_key) WHERE step < 10 GROUP BY ALL)
    JOIN ties USING (contact) GROUP BY step, record_key, flagged
)
SELECT record_key, flagged, risk FROM scores WHERE step = 10
