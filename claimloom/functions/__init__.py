"""Column expressions for text, dates, monetary amounts, ledger entry types and pseudonyms."""
