SELECT * EXCLUDE (match_key) FROM {{closed_extract}}
