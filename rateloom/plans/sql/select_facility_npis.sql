SELECT npi, state, city, facility_name, arg_min(code, place) AS matched_code,
       min(place)::INTEGER AS matched_position
FROM (SELECT *, unnest(taxonomy_codes) AS code, generate_subscripts(taxonomy_codes, 1) AS place
      FROM located_records)
WHERE left(code, 3) IN ('900', '910', '920')
GROUP BY ALL
