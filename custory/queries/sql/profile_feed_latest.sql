-- uses: latest_documents
SELECT * FROM latest_documents
