-- uses: keyed
SELECT record_key, min(record_ts) AS started_at, max(record_ts) AS ended_at, count(*) AS update_count,
       list_sort(list(DISTINCT kind)) AS kinds
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY record_key ORDER BY record_ts, seq) AS session_no
      FROM (SELECT *, epoch_us(record_ts)
                      - epoch_us(lag(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts, seq)) AS pause
            FROM keyed))
GROUP BY record_key, session_no
