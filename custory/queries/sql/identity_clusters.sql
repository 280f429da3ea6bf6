-- uses: contacts
WITH RECURSIVE stars AS (
    SELECT record_key, min(record_key) OVER (PARTITION BY contact) AS hub FROM contacts
), links AS (
    SELECT record_key AS here, hub AS there FROM stars UNION SELECT hub, record_key FROM stars
), reached(record_key, source) AS (
    SELECT DISTINCT record_key, record_key FROM keyed
    UNION SELECT there, source FROM reached JOIN links ON here = record_key WHERE there > source
)
SELECT record_key, min(source) AS cluster_key, count(*) OVER (PARTITION BY min(source)) AS cluster_size
FROM reached GROUP BY record_key
