"""Result stores that are updated incrementally from batch loads or micro-batches."""
