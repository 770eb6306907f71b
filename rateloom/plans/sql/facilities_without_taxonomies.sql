SELECT COLUMNS(lambda name: name NOT LIKE 'healthcare_provider_taxonomy_code%') FROM facilities
