SELECT id AS client_id, concat(name, ' (', code, ')') AS name_with_code FROM tblclient
