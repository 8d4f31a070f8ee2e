SELECT upper(rtrim(cpt, ' ')) AS cpt_code, upper(rtrim(dxcode, ' ')) AS diagnosis_code,
       count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM tbltransaction_dx JOIN tbltransaction ON id = transactionid
WHERE cpt_code <> '' AND diagnosis_code <> ''
GROUP BY cpt_code, diagnosis_code
QUALIFY estimate * 1000 >= total_rows
