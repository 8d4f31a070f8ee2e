SELECT id AS provider_id, code,
       rtrim(coalesce(array_to_string(
           [part FOR part IN [firstname, mi, lastname, suffix, degree] IF rtrim(part, ' ') <> ''],
           ' '), ''), ' ') AS name
FROM tblprovider
