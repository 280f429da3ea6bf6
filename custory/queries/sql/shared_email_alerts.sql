-- uses: key_ids
SELECT folded_address AS address, list(id ORDER BY since, id) AS customer_ids, count(*) AS holder_count,
       len(list_distinct(flatten(list(texts)))) AS spellings
FROM (SELECT folded_address, id, min(record_ts) AS since, list(email.address) AS texts
      FROM keyed JOIN key_ids USING (record_key) WHERE contains(folded_address, '@') GROUP BY ALL)
GROUP BY folded_address HAVING count(*) > 1
