-- uses: keyed
WITH given AS (
    SELECT *, row_number() OVER (ORDER BY record_ts, seq) AS place FROM keyed WHERE kind = 'phone'
), closed AS (
    SELECT *, lead(place) OVER in_key AS next_place, lead(record_ts) OVER in_key AS next_ts
    FROM given WINDOW in_key AS (PARTITION BY record_key ORDER BY place)
)
SELECT seq, digits AS phone, lag(record_key) OVER in_number AS from_key, record_key AS to_key, record_ts AS handed_at,
       CASE WHEN lag(next_place) OVER in_number < place THEN lag(next_ts) OVER in_number END AS released_at
FROM closed WHERE digits IS NOT NULL
WINDOW in_number AS (PARTITION BY digits ORDER BY place)
QUALIFY from_key <> to_key
