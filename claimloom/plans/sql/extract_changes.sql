SELECT match_key,
       CASE WHEN o.payer_id IS NULL THEN 'insert' WHEN n.payer_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.charge_id AS old_charge_id, n.charge_id AS new_charge_id,
       CASE WHEN change_type = 'update' THEN concat_ws(';',
           if(o.charge_id IS DISTINCT FROM n.charge_id, 'charge_id', NULL),
           if(o.submitted_date IS DISTINCT FROM n.submitted_date, 'submitted_date', NULL),
           if(o.remittance_date IS DISTINCT FROM n.remittance_date, 'remittance_date', NULL),
           if(o.cpt_code IS DISTINCT FROM n.cpt_code, 'cpt_code', NULL),
           if(o.diagnosis_code IS DISTINCT FROM n.diagnosis_code, 'diagnosis_code', NULL),
           if(o.payer IS DISTINCT FROM n.payer, 'payer', NULL),
           if(o.payer_id IS DISTINCT FROM n.payer_id, 'payer_id', NULL),
           if(o.payer_group IS DISTINCT FROM n.payer_group, 'payer_group', NULL),
           if(o.client IS DISTINCT FROM n.client, 'client', NULL),
           if(o.client_id IS DISTINCT FROM n.client_id, 'client_id', NULL),
           if(o.provider IS DISTINCT FROM n.provider, 'provider', NULL),
           if(o.provider_id IS DISTINCT FROM n.provider_id, 'provider_id', NULL),
           if(o.advice_list IS DISTINCT FROM n.advice_list, 'advice_list', NULL))
       END AS changed_columns
FROM {{closed_extract}} o
FULL JOIN {{keyed_extract}} n USING (match_key)
WHERE changed_columns IS DISTINCT FROM ''
