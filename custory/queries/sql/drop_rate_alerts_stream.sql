-- uses: rates
SELECT cluster_id, task_id, min(tick) AS first_tick, max(tick) AS last_tick, max(rate) AS peak_rate
FROM (SELECT cluster_id, task_id, tick, sum(rate) AS rate,
             second - 2 * row_number() OVER (PARTITION BY cluster_id, task_id ORDER BY second) AS run
      FROM rates WHERE metric_name = 'stream_task_metrics_dropped_records_total' AND second % 2 = 0
      GROUP BY cluster_id, task_id, tick, second HAVING round(sum(rates.rate), 6) > 0.1)
GROUP BY cluster_id, task_id, run
