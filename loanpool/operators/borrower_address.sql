-- Address of each loan's lowest-id borrower that has a contact row.
WITH r AS (
  SELECT l.entity, l.sz_loan_account_no, a.i_applicant_id,
    trim(concat_ws(' ', coalesce(c.current_sz_address_1, ''), coalesce(c.current_sz_address_2, ''),
                   coalesce(c.current_sz_address_3, ''))) AS customer_address,
    c.current_city, c.current_state, c.current_sz_postal_code
  FROM loans l
  JOIN applicants a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER'
  JOIN contacts c ON c.entity = a.entity AND c.sz_application_no = a.sz_application_no AND c.i_applicant_id = a.i_applicant_id),
o AS (
  SELECT *, row_number() OVER (PARTITION BY entity, sz_loan_account_no
    ORDER BY i_applicant_id, customer_address NULLS FIRST, current_city NULLS FIRST, current_state NULLS FIRST,
             current_sz_postal_code NULLS FIRST) AS rn
  FROM r)
SELECT entity, sz_loan_account_no, i_applicant_id, customer_address, current_city, current_state, current_sz_postal_code
FROM o WHERE rn = 1
