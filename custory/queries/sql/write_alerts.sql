-- uses: alert_lists
-- With the default page size of 5000 holders.
SELECT 'duplicate-phones' AS topic, phone AS record_key, page_no, page_count,
       to_json(customer_ids[page_no * 5000 - 4999:page_no * 5000])::VARCHAR AS payload
FROM (SELECT *, (holder_count + 4999) // 5000 AS page_count, unnest(generate_series(1, page_count)) AS page_no
      FROM alert_lists)
