-- uses: readings
SELECT tick, coalesce(labels['job'], '') AS job, thread_id, part.measurement,
       sum(value) FILTER (part.figure = 'total') AS total, sum(value) FILTER (part.figure = 'rate') AS rate,
       avg(value) FILTER (part.figure = 'ratio') AS ratio, avg(value) FILTER (part.figure = 'latency_avg') AS latency_avg,
       avg(value) FILTER (part.figure = 'records_avg') AS records_avg
FROM (SELECT *, regexp_extract(metric_name, '^stream_thread_metrics_(commit|poll|process)_(.*)$',
                               ['measurement', 'figure']) AS part FROM readings)
WHERE second % 2 = 0 AND (part.figure IN ('total', 'rate', 'records_avg') OR part.figure = 'ratio' AND value >= 0
                          OR part.figure = 'latency_avg' AND value > 0)
GROUP BY 1, 2, 3, 4
