-- uses: keyed
SELECT record_key, digits AS contact FROM keyed WHERE len(list_distinct(string_split(digits, ''))) > 1
UNION
SELECT record_key, folded_address FROM keyed WHERE contains(folded_address, '@')
