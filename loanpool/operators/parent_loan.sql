-- Loans on the application each borrower names as its existing one.
SELECT a.entity, a.sz_application_no, a.i_applicant_id, a.sz_exist_apln_no,
  l.sz_loan_account_no AS parent_loan_account_no, l.sz_product_code AS parent_product_code
FROM applicants a LEFT JOIN loans l ON l.entity = a.entity AND l.sz_application_no = a.sz_exist_apln_no
WHERE a.sz_appl_type_code = 'BORROWER'
