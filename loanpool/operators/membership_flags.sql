-- Restructured, serviceable-borrower-postcode and pending-document marks per loan.
WITH r AS (SELECT DISTINCT loan_number FROM restructures WHERE universe_mapping_rest_saha = 'Restructuring'),
pins AS (SELECT DISTINCT trim(pincode) AS pin FROM serviceable_pins WHERE trim(pincode) <> ''),
s AS (
  SELECT DISTINCT a.entity, a.sz_application_no
  FROM applicants a JOIN contacts c
    ON a.entity = c.entity AND a.sz_application_no = c.sz_application_no AND a.i_applicant_id = c.i_applicant_id
  JOIN pins ON trim(c.current_sz_postal_code) = pins.pin
  WHERE a.sz_appl_type_code = 'BORROWER'),
p AS (
  SELECT DISTINCT entity, sz_application_no FROM loan_documents
  WHERE otc_pdd = 'PDD' AND lower(doc_receivd_flag) IN ('n', 'no') AND is_deleted = false)
SELECT l.entity, l.sz_loan_account_no,
  CAST(CASE WHEN l.sz_loan_account_no IN (SELECT loan_number FROM r) THEN 1 ELSE 0 END AS INTEGER) AS is_restructured,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.entity = l.entity AND s.sz_application_no = l.sz_application_no)
       THEN 1 ELSE 0 END AS INTEGER) AS is_serviceable,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.entity = l.entity AND p.sz_application_no = l.sz_application_no)
       THEN 1 ELSE 0 END AS INTEGER) AS has_pending_pdd
FROM loans l
