-- uses: samples
-- Each counter's growth over the minute up to every whole second.
SELECT metric_name, label_text, cluster_id, instance, thread_id, task_id, job, second, to_timestamp(second) AS tick,
       sum(CASE WHEN value < earlier THEN value ELSE value - earlier END) AS increase,
       count(*) FILTER (value < earlier) AS resets,
       increase / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
FROM (SELECT *, lag(value) OVER (PARTITION BY metric_name, label_text, second ORDER BY ts) AS earlier
      FROM (SELECT * EXCLUDE (labels), coalesce(labels['job'], '') AS job,
                   (epoch_us(ts) + 999999) // 1000000 + unnest(range(60)) AS second
            FROM samples WHERE is_finite AND regexp_matches(metric_name, '_(total|sum)$')))
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8 HAVING count(*) > 1
