SELECT transactionid AS charge_id, dxcode AS code, sequence FROM tbltransaction_dx
