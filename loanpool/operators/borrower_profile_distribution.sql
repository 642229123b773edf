-- Borrowers per customer subtype with the self-employed share.
WITH b AS (
  SELECT CASE WHEN upper(trim(sz_salary_typ)) = 'SAL' THEN 'Salaried'
              WHEN upper(trim(sz_salary_typ)) IN ('SENP', 'SEP') THEN 'Self-Employed'
              ELSE sz_salary_typ END AS subtype
  FROM applicants WHERE sz_appl_type_code = 'BORROWER')
SELECT subtype, count(*) AS borrower_count,
  round(100.0 * (SELECT count(*) FROM b WHERE subtype = 'Self-Employed') / (SELECT count(*) FROM b), 1) AS self_employed_pct
FROM b GROUP BY subtype
