"""Revenue-cycle reports on the extract, the claims and the ledger."""
