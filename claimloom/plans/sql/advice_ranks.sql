-- uses: charge_advice
SELECT charge_key, transaction_id, code, seq FROM charge_advice
