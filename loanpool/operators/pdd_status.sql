-- Pending critical post-disbursement documents per loan.
WITH d AS (
  SELECT entity, loan_acc_no, document_name,
    (upper(otc_pdd) = 'PDD' AND lower(trim(critical)) LIKE '%critical%'
     AND doc_receivd_flag IS NOT NULL AND upper(trim(doc_receivd_flag)) <> 'YES') AS pending,
    coalesce(nullif(trim(document_name), ''), nullif(trim(document_desc), ''), 'Unknown Doc') AS label
  FROM loan_documents WHERE is_deleted IS NOT TRUE)
SELECT entity, loan_acc_no,
  CASE WHEN count(*) FILTER (WHERE pending) > 0 THEN 'N' ELSE 'Y' END AS pdd_complete,
  string_agg(label, '; ' ORDER BY document_name ASC NULLS LAST, label) FILTER (WHERE pending) AS pending_docs
FROM d GROUP BY entity, loan_acc_no
