-- uses: versions
SELECT * EXCLUDE (seq) FROM versions
