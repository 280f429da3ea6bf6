-- uses: valid_entries
WITH linked AS (
    SELECT *, lead(valid_from) OVER in_list AS next_start, lead(entry_no) OVER in_list IS NULL AS is_last
    FROM valid_entries WINDOW in_list AS (PARTITION BY arrival, list_name ORDER BY entry_no)
), findings AS (
    SELECT arrival, list_name, 'missing_start' AS finding FROM linked WHERE valid_from IS NULL
    UNION ALL SELECT arrival, list_name, 'inverted' FROM linked WHERE valid_to < valid_from
    UNION ALL SELECT arrival, list_name, 'broken_link' FROM linked
              WHERE NOT is_last AND (valid_to = next_start) IS NOT TRUE
    UNION ALL SELECT arrival, list_name, 'closed_tail' FROM linked WHERE is_last AND valid_to IS NOT NULL
    UNION ALL SELECT arrival, 'names', 'name_mismatch'
              FROM decoded_documents
              LEFT JOIN (SELECT arrival, {first_name: a, last_name: b} AS last_element FROM linked
                         WHERE list_name = 'names' AND is_last AND has_element) USING (arrival)
              WHERE reason IS NULL AND current_name IS DISTINCT FROM last_element
)
SELECT topic, partition_id, log_offset, list_name, finding, record_key, count(*) AS occurrences
FROM findings JOIN decoded_documents USING (arrival) GROUP BY ALL
