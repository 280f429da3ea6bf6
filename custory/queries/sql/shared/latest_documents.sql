-- uses: decoded_documents
SELECT record_key, log_offset, customer_id, current_name,
       coalesce(list({valid_from: valid_from, valid_to: valid_to,
                      element: CASE WHEN has_element THEN {first_name: a, last_name: b} END} ORDER BY entry_no)
                FILTER (list_name = 'names'), []) AS names,
       coalesce(list({valid_from: valid_from, valid_to: valid_to,
                      element: CASE WHEN has_element THEN {email_type: a, address: b} END} ORDER BY entry_no)
                FILTER (list_name = 'emails'), []) AS emails,
       coalesce(list({valid_from: valid_from, valid_to: valid_to,
                      element: CASE WHEN has_element THEN {phone_type: a, phone_number: b} END} ORDER BY entry_no)
                FILTER (list_name = 'phones'), []) AS phones
FROM (SELECT * FROM decoded_documents WHERE reason IS NULL AND record_key IS NOT NULL
      QUALIFY arrival = max(arrival) OVER (PARTITION BY record_key))
LEFT JOIN document_entries ON text = payload
GROUP BY 1, 2, 3, 4
