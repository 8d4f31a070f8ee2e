SELECT id AS provider_id, firstname || ' ' || lastname AS complete_name FROM tblprovider
