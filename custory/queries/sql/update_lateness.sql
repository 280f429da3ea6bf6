-- uses: updates
SELECT partition_id, timezone('UTC', stream_time)::DATE AS stream_day, count(*) AS update_count,
       count(*) FILTER (lateness > 0) AS late_count, avg(lateness) FILTER (lateness > 0) AS mean_lateness_ms,
       max(lateness) AS max_lateness_ms
FROM (SELECT partition_id, max(event_time) OVER (PARTITION BY partition_id ORDER BY seq) AS stream_time,
             epoch_ms(stream_time) - epoch_ms(event_time) AS lateness
      FROM updates)
GROUP BY ALL
