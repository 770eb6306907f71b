SELECT * FROM registry_rows
