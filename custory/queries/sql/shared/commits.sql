SELECT DISTINCT * FROM committed_offsets
