SELECT id AS provider_id,
       length(rtrim(firstname, ' '))::INT AS first_name_length,
       length(rtrim(mi, ' '))::INT AS middle_initial_length,
       length(rtrim(lastname, ' '))::INT AS last_name_length,
       length(rtrim(suffix, ' '))::INT AS suffix_length,
       length(rtrim(degree, ' '))::INT AS degree_length
FROM tblprovider
