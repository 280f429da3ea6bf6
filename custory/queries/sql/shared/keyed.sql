-- uses: updates
SELECT * FROM updates WHERE record_key IS NOT NULL
