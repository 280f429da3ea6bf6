-- uses: valid_entries
WITH placed AS (
    SELECT topic, partition_id, log_offset, record_ts, reason,
           row_number() OVER (ORDER BY record_ts, topic, partition_id, log_offset) AS place
    FROM decoded_documents
), faults AS (
    SELECT *, lag(record_ts, 4) OVER (PARTITION BY partition_id ORDER BY place) >= record_ts - INTERVAL 30 SECOND AS in_burst
    FROM placed WHERE reason IS NOT NULL
), stops AS (
    SELECT unnest([1, 2, 3])::BIGINT AS run_no, unnest([coalesce(first_stop, never), coalesce(second_stop, never), never]) AS stop
    FROM (SELECT *, (SELECT min(place) FROM faults WHERE in_burst AND place >= first_stop) AS second_stop
          FROM (SELECT min(place) FILTER (reason = 'null_value') AS first_stop, count(*) + 1 AS never FROM placed))
), totals AS (
    SELECT run_no, count(*) AS shared_numbers, sum(holders)::BIGINT AS holder_total
    FROM (SELECT run_no, count(DISTINCT customer_id) AS holders
          FROM valid_entries JOIN placed USING (topic, partition_id, log_offset) JOIN stops ON placed.place < stop
          WHERE digits IS NOT NULL GROUP BY run_no, digits)
    WHERE holders > 1 GROUP BY run_no
)
SELECT run_no, topic, partition_id, count(*) FILTER (place < stop AND reason IS NULL) AS processed,
       count(reason) FILTER (place < stop) AS skipped, count(*) FILTER (place >= stop) AS pending,
       max(log_offset) FILTER (place = stop) AS failed_offset,
       coalesce(max(shared_numbers), 0) AS shared_numbers, coalesce(max(holder_total), 0) AS holder_total
FROM placed, stops LEFT JOIN totals USING (run_no)
GROUP BY run_no, topic, partition_id
