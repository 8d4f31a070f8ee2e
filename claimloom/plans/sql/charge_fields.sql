SELECT id AS charge_id, servicedate AS service_date, cpt AS cpt_code, clientid AS client_id,
       providerid AS provider_id
FROM tbltransaction
