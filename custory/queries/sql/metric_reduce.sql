-- uses: samples
SELECT metric_name, label_text, count(*) AS samples, count(finite) AS finite_samples, avg(finite) AS mean,
       max(finite) AS highest, sum(finite) AS total, arg_max_null(finite, ts) AS latest, arg_max(finite, ts) AS latest_finite
FROM (SELECT *, CASE WHEN is_finite THEN value END AS finite FROM samples) GROUP BY 1, 2
