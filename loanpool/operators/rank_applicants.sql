-- Party slots: borrowers first, then all others, by applicant id.
SELECT entity, sz_application_no, i_applicant_id, sz_appl_type_code,
  CAST(row_number() OVER (PARTITION BY entity, sz_application_no
       ORDER BY CASE WHEN sz_appl_type_code = 'BORROWER' THEN 0 ELSE 1 END, i_applicant_id) AS INTEGER) AS seq
FROM applicants
