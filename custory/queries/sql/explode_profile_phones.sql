-- uses: valid_entries
SELECT topic, partition_id, log_offset, entry_no, customer_id, b AS phone_number, digits AS phone, valid_from, valid_to
FROM valid_entries WHERE digits IS NOT NULL
