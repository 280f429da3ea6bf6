-- uses: drops
WITH placed AS (
    SELECT topic, partition_id, log_offset, decoded_log.reason, recent_drops,
           row_number() OVER (ORDER BY decoded_log.record_ts, topic, partition_id, log_offset) AS place
    FROM decoded_log LEFT JOIN drops USING (topic, partition_id, log_offset)
)
SELECT topic, partition_id, count(*) FILTER (place < stop AND reason IS NULL) AS processed,
       count(reason) FILTER (place < stop) AS skipped, count(*) FILTER (place >= stop) AS pending,
       max(log_offset) FILTER (place = stop) AS failed_offset
FROM (SELECT *, (SELECT coalesce(min(place) FILTER (recent_drops > 3), count(*) + 1) FROM placed) AS stop FROM placed)
GROUP BY topic, partition_id
