-- uses: valid_entries
WITH chained AS (
    SELECT topic, partition_id, log_offset, record_key, arrival,
           lag(arrival) OVER in_key AS previous_arrival, lag(log_offset) OVER in_key AS previous_offset
    FROM decoded_documents WHERE reason IS NULL AND record_key IS NOT NULL
    WINDOW in_key AS (PARTITION BY record_key ORDER BY arrival)
), tallies AS (
    SELECT chained.arrival, list_name, count(*) FILTER (entry.arrival = chained.arrival) AS has,
           count(*) FILTER (entry.arrival = previous_arrival) AS had
    FROM chained JOIN valid_entries AS entry
      ON entry.record_key = chained.record_key AND entry.arrival IN (chained.arrival, previous_arrival)
    GROUP BY chained.arrival, list_name, valid_from, has_element, a, b
)
SELECT topic, partition_id, log_offset, list_name, record_key, previous_offset, sum(has)::BIGINT AS entries,
       sum(greatest(has - had, 0))::BIGINT AS added, sum(greatest(had - has, 0))::BIGINT AS lost
FROM tallies JOIN chained USING (arrival) GROUP BY ALL HAVING added > 0 OR lost > 0
