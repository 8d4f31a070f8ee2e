SELECT id AS charge_id, rtrim(labtestidentifier, ' ') AS unpadded,
       ends_with(labtestidentifier, ' ') AS padded
FROM tbltransaction
