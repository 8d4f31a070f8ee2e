-- uses: keyed_extract
SELECT * EXCLUDE (match_key) FROM keyed_extract
