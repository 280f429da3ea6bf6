-- uses: keyed
SELECT call.seq, record_key, call.record_ts, count(*) AS email_updates,
       last(mail.seq ORDER BY mail.record_ts, mail.seq) AS email_seq, max(mail.record_ts) AS email_ts
FROM keyed AS call JOIN keyed AS mail USING (record_key)
WHERE call.kind = 'phone' AND mail.kind = 'email'
  AND epoch_us(call.record_ts) - epoch_us(mail.record_ts) BETWEEN 0 AND 600000000
GROUP BY ALL
