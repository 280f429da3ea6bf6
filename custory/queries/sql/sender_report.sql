-- uses: updates
SELECT topic, kind, kind IN ('name', 'email', 'phone') AND topic <> kind || 's' AS is_misrouted, count(*) AS update_count,
       count(offset_ms) AS with_sender_time, min(offset_ms) AS least_offset_ms, max(offset_ms) AS greatest_offset_ms
FROM (SELECT *, epoch_ms(date_trunc('millisecond', payload_ts)) - epoch_ms(event_time) AS offset_ms FROM updates)
GROUP BY topic, kind
