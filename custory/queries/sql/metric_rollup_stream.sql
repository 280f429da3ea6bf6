-- uses: samples
SELECT metric_name, label_text, date_trunc('minute', ts) AS minute_start, count(*) AS samples,
       min(value) AS lowest, max(value) AS highest, avg(value) AS mean, arg_max(value, ts) AS latest
FROM samples WHERE is_finite GROUP BY 1, 2, 3
