-- uses: charge_key, ledger_entries
WITH RECURSIVE ties AS (
    SELECT charge_id, 'key ' || match_key AS tie
    FROM tbltransaction JOIN charge_key ON id = charge_id
    WHERE rtrim(labtestidentifier, ' ') <> ''
    UNION
    SELECT charge_id, 'claim ' || claim_id FROM ledger_entries WHERE charge_id IS NOT NULL
),
links AS (SELECT DISTINCT x.charge_id AS a, y.charge_id AS b FROM ties x JOIN ties y USING (tie)),
lowest (charge_id, episode_id) USING KEY (charge_id) AS (
    SELECT id, id FROM tbltransaction
    UNION ALL
    SELECT b, min(changed.episode_id)
    FROM lowest changed
    JOIN links ON a = changed.charge_id
    JOIN recurring.lowest known ON known.charge_id = b AND changed.episode_id < known.episode_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY episode_id) AS episode_size FROM lowest
