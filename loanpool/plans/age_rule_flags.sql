-- Each buyer's age rule per loan and borrower.
WITH r AS (
  SELECT l.entity, l.sz_loan_account_no, a.i_applicant_id,
    CAST(coalesce(trunc(({as_of} - a.dt_birth_date) / 365.25), 0) AS INTEGER) AS age,
    CAST(coalesce(trunc((l.maturity_date - a.dt_birth_date) / 365.25), 999) AS INTEGER) AS mat,
    CASE WHEN a.i_applicant_id IS NULL THEN 'OTHER'
         WHEN lower(coalesce(a.income_program, '')) LIKE '%salar%' THEN 'SALARIED'
         WHEN lower(coalesce(a.income_program, '')) LIKE '%senp%' OR lower(coalesce(a.income_program, '')) LIKE '%sep%' THEN 'SENP'
         ELSE 'OTHER' END AS profile
  FROM loans l LEFT JOIN applicants a
    ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER')
SELECT entity, sz_loan_account_no, i_applicant_id,
  age >= 21 AND mat <= 75 AS bajaj_age_ok,
  age >= 18 AND ((profile = 'SALARIED' AND mat <= 60) OR (profile = 'SENP' AND mat <= 70)) AS abfl_age_ok
FROM r
