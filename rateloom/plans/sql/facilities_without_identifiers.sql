SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^other_provider_identifier.*_[1-9]$'))
FROM facilities
