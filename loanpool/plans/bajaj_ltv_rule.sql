-- Current LTV cap per loan and borrower, relaxed for high scores or self-occupied property.
WITH c AS (
  SELECT entity, sz_application_no, sum(coalesce(a_i_tot_valuation, 0)) AS total,
    arg_max(property_occupation, (coalesce(a_i_tot_valuation, 0), property_occupation))
      FILTER (WHERE property_occupation IS NOT NULL) AS occ
  FROM assets WHERE sz_application_no IS NOT NULL GROUP BY entity, sz_application_no),
r AS (
  SELECT l.entity, l.sz_loan_account_no, a.i_applicant_id,
    coalesce(CASE WHEN coalesce(c.total, 0) <> 0
      THEN CAST(coalesce(l.principal_outstanding, 0) AS DOUBLE) * 100.0 / CAST(c.total AS DOUBLE) END, 999) AS ltv,
    CASE WHEN a.i_applicant_id IS NULL THEN -10
         WHEN regexp_full_match(regexp_replace(coalesce(a.sz_cibil_score, ''), '^\s+|\s+$', '', 'g'), '[0-9]+')
              AND TRY_CAST(regexp_replace(a.sz_cibil_score, '^\s+|\s+$', '', 'g') AS INTEGER) >= 300
         THEN TRY_CAST(regexp_replace(a.sz_cibil_score, '^\s+|\s+$', '', 'g') AS INTEGER) ELSE -1 END AS score,
    upper(coalesce(c.occ, '')) AS occ
  FROM loans l
  LEFT JOIN applicants a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER'
  LEFT JOIN c ON c.entity = l.entity AND c.sz_application_no = l.sz_application_no)
SELECT entity, sz_loan_account_no, i_applicant_id,
  ltv < 70 OR (ltv < 75 AND (score > 750 OR occ LIKE '%SELF%')) AS ltv_ok
FROM r
