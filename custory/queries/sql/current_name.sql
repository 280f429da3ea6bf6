-- uses: keyed
SELECT record_key, arg_max_null(person, seq) FILTER (kind = 'name') AS current_name FROM keyed GROUP BY record_key
