-- uses: client_labels, provider_labels
SELECT t.id AS charge_id, l.longname AS lab_name, client, provider
FROM tbltransaction t
LEFT JOIN tbllabcompany l ON l.id = performinglabid
LEFT JOIN client_labels ON client_id = clientid
LEFT JOIN provider_labels ON provider_id = providerid
