-- Applications with a pending, undeleted post-disbursement document.
SELECT DISTINCT entity, sz_application_no FROM loan_documents
WHERE otc_pdd = 'PDD' AND lower(doc_receivd_flag) IN ('n', 'no') AND is_deleted = false
  AND sz_application_no IS NOT NULL
