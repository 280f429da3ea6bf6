-- uses: samples
-- What each series reads at every whole second. A query keeps the seconds that are multiples of its step.
SELECT *, to_timestamp(second) AS tick
FROM (SELECT *, unnest(range((epoch_us(ts) + 999999) // 1000000, (until + 999999) // 1000000)) AS second
      FROM (SELECT *, least(epoch_us(ts) + 300000000,
                            epoch_us(lead(ts) OVER (PARTITION BY metric_name, labels ORDER BY ts))) AS until
            FROM samples)
      WHERE is_finite)
