-- uses: client_labels
SELECT client_id, nullif(client, '') AS client FROM client_labels
