-- uses: updates
WITH sets AS (
    SELECT address, list_distinct([substring(address, i, 3) FOR i IN range(1, length(address) - 1)]) AS trigrams
    FROM (SELECT DISTINCT folded_address AS address FROM updates WHERE contains(folded_address, '@'))
), leading_tokens AS (
    -- Two sets that are 80% alike meet within the first fifth, plus one, of each in any common order.
    SELECT address, trigram
    FROM (SELECT *, count(*) OVER (PARTITION BY trigram) AS frequency
          FROM (SELECT address, len(trigrams) AS size, unnest(trigrams) AS trigram FROM sets))
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY frequency, trigram) <= size // 5 + 1
), pairs AS (
    SELECT DISTINCT a.address AS address_a, b.address AS address_b
    FROM leading_tokens AS a JOIN leading_tokens AS b USING (trigram)
    WHERE a.address < b.address
)
SELECT address_a, address_b,
       len(list_intersect(a.trigrams, b.trigrams)) / len(list_distinct(a.trigrams || b.trigrams)) AS similarity
FROM pairs JOIN sets AS a ON a.address = address_a JOIN sets AS b ON b.address = address_b
WHERE similarity >= 0.8
