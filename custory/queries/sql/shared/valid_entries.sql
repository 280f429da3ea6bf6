-- uses: decoded_documents
SELECT decoded_documents.*, document_entries.* EXCLUDE (text, is_bad),
       CASE WHEN list_name = 'phones' THEN regexp_replace(b, '[^0-9]', '', 'g') END AS digits
FROM decoded_documents JOIN document_entries ON text = payload WHERE reason IS NULL
