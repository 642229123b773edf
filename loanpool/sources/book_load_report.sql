-- Per extract: rows read, rows with a NULL key, rows beyond the first per key and exact repeated rows.
SELECT 'loans' AS table_name,
       (SELECT count(*) FROM loans) AS rows_read,
       (SELECT count(*) FROM loans WHERE entity IS NULL OR sz_loan_account_no IS NULL) AS null_key_rows,
       (SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_loan_account_no FROM loans)) AS duplicate_key_rows,
       (SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)) AS exact_duplicate_rows
UNION ALL
SELECT 'applications' AS table_name,
       (SELECT count(*) FROM applications) AS rows_read,
       (SELECT count(*) FROM applications WHERE entity IS NULL OR sz_application_no IS NULL) AS null_key_rows,
       (SELECT count(*) FROM applications) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_application_no FROM applications)) AS duplicate_key_rows,
       (SELECT count(*) FROM applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applications)) AS exact_duplicate_rows
UNION ALL
SELECT 'applicants' AS table_name,
       (SELECT count(*) FROM applicants) AS rows_read,
       (SELECT count(*) FROM applicants WHERE entity IS NULL OR sz_application_no IS NULL OR i_applicant_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM applicants) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_application_no, i_applicant_id FROM applicants)) AS duplicate_key_rows,
       (SELECT count(*) FROM applicants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicants)) AS exact_duplicate_rows
UNION ALL
SELECT 'contacts' AS table_name,
       (SELECT count(*) FROM contacts) AS rows_read,
       (SELECT count(*) FROM contacts WHERE entity IS NULL OR sz_application_no IS NULL OR i_applicant_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_application_no, i_applicant_id FROM contacts)) AS duplicate_key_rows,
       (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS exact_duplicate_rows
UNION ALL
SELECT 'assets' AS table_name,
       (SELECT count(*) FROM assets) AS rows_read,
       (SELECT count(*) FROM assets WHERE entity IS NULL OR sz_application_no IS NULL OR i_asset_srno IS NULL) AS null_key_rows,
       (SELECT count(*) FROM assets) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_application_no, i_asset_srno FROM assets)) AS duplicate_key_rows,
       (SELECT count(*) FROM assets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assets)) AS exact_duplicate_rows
UNION ALL
SELECT 'status_monthly' AS table_name,
       (SELECT count(*) FROM status_monthly) AS rows_read,
       (SELECT count(*) FROM status_monthly WHERE entity IS NULL OR sz_loan_account_no IS NULL OR dt_businessdate IS NULL) AS null_key_rows,
       (SELECT count(*) FROM status_monthly) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_loan_account_no, dt_businessdate FROM status_monthly)) AS duplicate_key_rows,
       (SELECT count(*) FROM status_monthly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM status_monthly)) AS exact_duplicate_rows
UNION ALL
SELECT 'presentations' AS table_name,
       (SELECT count(*) FROM presentations) AS rows_read,
       (SELECT count(*) FROM presentations WHERE entity IS NULL OR sz_loan_account_no IS NULL OR dt_installmentdue IS NULL) AS null_key_rows,
       (SELECT count(*) FROM presentations) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_loan_account_no, dt_installmentdue FROM presentations)) AS duplicate_key_rows,
       (SELECT count(*) FROM presentations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM presentations)) AS exact_duplicate_rows
UNION ALL
SELECT 'installments' AS table_name,
       (SELECT count(*) FROM installments) AS rows_read,
       (SELECT count(*) FROM installments WHERE entity IS NULL OR sz_loan_account_no IS NULL OR i_installment_no IS NULL) AS null_key_rows,
       (SELECT count(*) FROM installments) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_loan_account_no, i_installment_no FROM installments)) AS duplicate_key_rows,
       (SELECT count(*) FROM installments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments)) AS exact_duplicate_rows
UNION ALL
SELECT 'disbursements' AS table_name,
       (SELECT count(*) FROM disbursements) AS rows_read,
       (SELECT count(*) FROM disbursements WHERE entity IS NULL OR sz_loan_account_no IS NULL OR i_tranch_srno IS NULL) AS null_key_rows,
       (SELECT count(*) FROM disbursements) - (SELECT count(*) FROM (SELECT DISTINCT entity, sz_loan_account_no, i_tranch_srno FROM disbursements)) AS duplicate_key_rows,
       (SELECT count(*) FROM disbursements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM disbursements)) AS exact_duplicate_rows
UNION ALL
SELECT 'loan_documents' AS table_name,
       (SELECT count(*) FROM loan_documents) AS rows_read,
       (SELECT count(*) FROM loan_documents WHERE entity IS NULL OR loan_acc_no IS NULL OR document_name IS NULL) AS null_key_rows,
       (SELECT count(*) FROM loan_documents) - (SELECT count(*) FROM (SELECT DISTINCT entity, loan_acc_no, document_name FROM loan_documents)) AS duplicate_key_rows,
       (SELECT count(*) FROM loan_documents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_documents)) AS exact_duplicate_rows
UNION ALL
SELECT 'restructures' AS table_name,
       (SELECT count(*) FROM restructures) AS rows_read,
       (SELECT count(*) FROM restructures WHERE loan_number IS NULL) AS null_key_rows,
       (SELECT count(*) FROM restructures) - (SELECT count(*) FROM (SELECT DISTINCT loan_number FROM restructures)) AS duplicate_key_rows,
       (SELECT count(*) FROM restructures) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restructures)) AS exact_duplicate_rows
UNION ALL
SELECT 'serviceable_pins' AS table_name,
       (SELECT count(*) FROM serviceable_pins) AS rows_read,
       (SELECT count(*) FROM serviceable_pins WHERE pincode IS NULL) AS null_key_rows,
       (SELECT count(*) FROM serviceable_pins) - (SELECT count(*) FROM (SELECT DISTINCT pincode FROM serviceable_pins)) AS duplicate_key_rows,
       (SELECT count(*) FROM serviceable_pins) - (SELECT count(*) FROM (SELECT DISTINCT * FROM serviceable_pins)) AS exact_duplicate_rows
