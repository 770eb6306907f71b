SELECT * FROM links WHERE file_id IN (SELECT id FROM current_files)
