-- uses: readings, rates
SELECT tick, job, thread_id, split_part(metric_name, '_', 4) AS measurement,
       sum(value) AS reported_rate, sum(rate) AS computed_rate
FROM (SELECT second, tick, coalesce(labels['job'], '') AS job, thread_id, metric_name, value FROM readings
      WHERE regexp_full_match(metric_name, 'stream_thread_metrics_(commit|poll|process)_rate')
      UNION ALL BY NAME
      SELECT second, tick, job, thread_id, metric_name, rate FROM rates
      WHERE regexp_full_match(metric_name, 'stream_thread_metrics_(commit|poll|process)_total'))
WHERE second % 2 = 0 GROUP BY 1, 2, 3, 4
