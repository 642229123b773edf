SELECT entity, sz_loan_account_no, max(dpd)::INTEGER AS max_dpd_ever_reconciled,
  max(CASE WHEN monthly THEN dpd ELSE 0 END)::INTEGER AS max_dpd_monthly, max(CASE WHEN monthly THEN 0 ELSE dpd END)::INTEGER AS max_dpd_daily
FROM (SELECT entity, sz_loan_account_no, coalesce(i_dpd, 0) AS dpd, true AS monthly FROM status_monthly
      UNION ALL SELECT entity, sz_loan_account_no, coalesce(i_dpd, 0), false FROM provisions)
GROUP BY entity, sz_loan_account_no
