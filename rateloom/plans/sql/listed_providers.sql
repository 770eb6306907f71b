SELECT npi, tin_id FROM tin_npis WHERE npi IN (SELECT npi FROM listed_npis)
