SELECT transactiondetailid AS entry_id, claimtransactionremittanceid AS remittance_id,
       code, sequence
FROM tblclaim_remittance_transaction_advice
