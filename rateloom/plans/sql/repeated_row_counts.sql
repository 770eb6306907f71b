SELECT filename, rows_read - distinct_rows AS duplicates_removed FROM bundle_sizes
