-- Borrower occupation blacklist per loan and borrower.
SELECT l.entity, l.sz_loan_account_no, a.i_applicant_id,
  NOT regexp_matches(upper(coalesce(a.sz_primary_occupation, '')), 'LAWYER|POLICE|PEP|REAL ESTATE|BROKER|BUILDER')
    AS occupation_ok
FROM loans l LEFT JOIN applicants a
  ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER'
