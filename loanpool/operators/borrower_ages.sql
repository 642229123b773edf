-- Current age and age at maturity per loan and borrower, with screening defaults.
SELECT l.entity, l.sz_loan_account_no, a.i_applicant_id,
  CAST(coalesce(trunc(({as_of} - a.dt_birth_date) / 365.25), 0) AS INTEGER) AS age_current,
  CAST(coalesce(trunc((l.maturity_date - a.dt_birth_date) / 365.25), 999) AS INTEGER) AS age_at_maturity
FROM loans l LEFT JOIN applicants a
  ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER'
