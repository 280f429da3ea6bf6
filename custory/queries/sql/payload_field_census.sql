-- uses: update_bodies
SELECT coalesce(tag, '') AS tag, member.key AS member_name,
       CASE coalesce(json_type(member.value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM (SELECT tag, record_ts, unnest(map_entries(members)) AS member
      FROM (SELECT DISTINCT *, payload AS text FROM update_log)
      JOIN json_objects USING (text) JOIN update_bodies USING (text))
GROUP BY 1, 2, 3
