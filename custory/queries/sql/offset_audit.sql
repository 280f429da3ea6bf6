SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS record_count,
       sum(copies - 1)::BIGINT AS extra_copies, count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS widest_gap,
       first(log_offset + 1 ORDER BY gap DESC, log_offset) FILTER (gap > 0) AS widest_gap_start
FROM (SELECT topic, partition_id, log_offset, count(*) AS copies,
             coalesce(lead(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) - log_offset - 1, 0) AS gap
      FROM update_log GROUP BY 1, 2, 3)
GROUP BY topic, partition_id
