-- uses: json_objects
-- Each item of each history list. The element's two members are `a` and `b`.
SELECT text, list_name, entry_no, instants[1] AS valid_from, instants[2] AS valid_to,
       coalesce(json_type(item, '$.element') = 'OBJECT', false) AS has_element,
       json_extract_string(item, a_path) AS a, json_extract_string(item, b_path) AS b,
       coalesce(json_type(item) IS DISTINCT FROM 'OBJECT' OR list_count(stamps) <> list_count(instants)
                OR json_type(item, '$.element') NOT IN ('OBJECT', 'NULL')
                OR [json_type(item, a_path), json_type(item, b_path)] && ['OBJECT', 'ARRAY'], false) AS is_bad
FROM (SELECT *, [item ->> 'start', item ->> 'end'] AS stamps,
             [CASE WHEN regexp_full_match(s, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(regexp_replace(s, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END FOR s IN stamps] AS instants
      FROM (SELECT text, list_name, a_path, b_path, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no
            FROM (SELECT *, json_extract(members[list_name], '$[*]') AS items
                  FROM (SELECT *, unnest(['names', 'emails', 'phones']) AS list_name,
                               '$.element.' || unnest(['firstName', 'type', 'type']) AS a_path,
                               '$.element.' || unnest(['lastName', 'email', 'phoneNumber']) AS b_path
                        FROM json_objects))))
