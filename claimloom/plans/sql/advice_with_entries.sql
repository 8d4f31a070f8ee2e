-- uses: stated_advice_rows, distinct_ledger_rows
SELECT * FROM stated_advice_rows JOIN distinct_ledger_rows USING (entry_id)
