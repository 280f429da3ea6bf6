-- uses: samples
SELECT label_text, count(*) AS samples, max(ts) AS last_ts, regr_slope(value, seconds) AS keys_per_second,
       regr_intercept(value, seconds) + 3600 * regr_slope(value, seconds) AS projected_keys
FROM (SELECT *, (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY label_text))) / 1e6 AS seconds
      FROM samples WHERE metric_name = 'stream_state_metrics' AND metric = 'estimate-num-keys' AND is_finite)
GROUP BY label_text HAVING count(*) > 1
