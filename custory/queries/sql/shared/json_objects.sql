-- uses: json_texts
-- The texts that are objects, each with a map of its members. Of a member named twice, the last holds.
SELECT text,
       map_from_entries([(name, items[i]) FOR name, i IN names IF NOT list_contains(names[i + 1:], name)]) AS members
FROM (SELECT text, json_keys(object) AS names, json_extract(object, '$.*') AS items
      FROM (SELECT text, CASE WHEN is_strict THEN text END AS object FROM json_texts)
      WHERE json_type(object) = 'OBJECT')
