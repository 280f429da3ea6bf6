-- Every distinct payload and request body. DuckDB accepts trailing commas, NaN and Infinity; strict JSON does not.
SELECT text, json_valid(text) AND NOT regexp_matches(outside_strings, '(?i),\s*[]}]|nan|inf') AS is_strict
FROM (SELECT text, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings
      FROM (SELECT payload AS text FROM update_log
            UNION SELECT payload FROM profile_log
            UNION SELECT request_body FROM update_requests))
