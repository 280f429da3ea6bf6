-- uses: samples
SELECT * FROM samples WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 5 MINUTE
QUALIFY ts = max(ts) OVER (PARTITION BY metric_name, labels) AND is_finite
