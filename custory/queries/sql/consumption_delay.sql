-- uses: commits, both_logs
WITH delays AS (
    SELECT group_id, topic, record_ts::DATE AS record_day,
           greatest(epoch_us(min(committed_at) FILTER (commits.log_offset > log.log_offset)) // 1000
                    - epoch_us(record_ts) // 1000, 0) AS delay
    FROM (SELECT *, row_number() OVER () AS record_no FROM both_logs) AS log JOIN commits USING (topic, partition_id)
    GROUP BY group_id, topic, record_no, record_ts
    HAVING bool_or(commits.log_offset <= log.log_offset) AND bool_or(commits.log_offset > log.log_offset)
)
SELECT group_id, topic, record_day, count(*) AS record_count, avg(delay) AS mean_delay_ms,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_ms, max(delay) AS max_delay_ms
FROM delays GROUP BY group_id, topic, record_day
