-- uses: ledger_entries
SELECT p.entry_id AS payment_id, p.posted_to AS charge_id, r.entry_id AS remittance_entry_id,
       (epoch_us(r.post_date) - epoch_us(p.post_date)) // 1000000 AS gap_seconds
FROM (SELECT * FROM ledger_entries WHERE type_id = 3 AND amount < 0) p
LEFT JOIN (SELECT * FROM ledger_entries WHERE type_id = 5) r
       ON r.posted_to = p.posted_to
      AND r.post_date BETWEEN p.post_date - INTERVAL 168 HOUR AND p.post_date + INTERVAL 168 HOUR
QUALIFY row_number() OVER (
    PARTITION BY p.entry_id
    ORDER BY abs(epoch_us(r.post_date) - epoch_us(p.post_date)), r.entry_id) = 1
