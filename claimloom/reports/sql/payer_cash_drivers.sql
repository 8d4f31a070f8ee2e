-- uses: ledger_entries
WITH cells AS (
    SELECT payer_id, procedure_id, year(post_date) = 2024 AS is_new,
           count(DISTINCT charge_id) AS units, coalesce(sum(-amount), 0) AS cash
    FROM ledger_entries
    WHERE type_id = 3 AND year(post_date) IN (2023, 2024)
      AND procedure_id IS NOT NULL AND payer_id IS NOT NULL
    GROUP BY ALL),
payers AS (
    SELECT payer_id,
           coalesce(sum(o.units), 0)::BIGINT AS old_units,
           coalesce(sum(n.units), 0)::BIGINT AS new_units,
           coalesce(sum(o.cash), 0) AS old_cash, coalesce(sum(n.cash), 0) AS new_cash,
           if(old_units = 0, new_cash::DOUBLE,
              (new_units - old_units) * old_cash::DOUBLE / old_units) AS volume,
           coalesce(sum(n.cash::DOUBLE - n.units * o.cash::DOUBLE / o.units), 0) AS rate,
           (new_cash - old_cash)::DOUBLE - volume - rate AS mix
    FROM (FROM cells WHERE NOT is_new) o
    FULL JOIN (FROM cells WHERE is_new) n USING (payer_id, procedure_id)
    GROUP BY payer_id)
SELECT payer_id, old_units, new_units, old_cash, new_cash,
       if(abs(volume) > 1e-6, volume, 0) AS volume_effect,
       if(abs(rate) > 1e-6, rate, 0) AS rate_effect, if(abs(mix) > 1e-6, mix, 0) AS mix_effect
FROM payers
