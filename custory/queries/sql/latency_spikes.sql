-- uses: samples
WITH latencies AS (
    SELECT metric_name, label_text, ts, value FROM samples WHERE ends_with(metric_name, '_latency_avg') AND is_finite
), levels AS (
    SELECT metric_name, label_text, baseline, list_sort([abs(v - baseline) FOR v IN sorted])[middle] AS spread
    FROM (SELECT metric_name, label_text, list(value ORDER BY value) AS sorted, (count(*) + 1) // 2 AS middle,
                 sorted[middle] AS baseline
          FROM latencies GROUP BY 1, 2)
)
SELECT metric_name, label_text, ts, value AS sample_value, baseline, spread, (value - baseline) / spread AS score
FROM latencies JOIN levels USING (metric_name, label_text) WHERE spread > 0 AND score > 6
