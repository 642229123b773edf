-- Delinquency features per loan at the month-end cutoff.
SELECT entity, sz_loan_account_no,
  CAST(max(coalesce(i_dpd, 0)) FILTER (WHERE dt_businessdate = {cutoff}) AS INTEGER) AS dpd_last_month,
  CAST(coalesce(max(coalesce(f_overdue_principal, 0)) FILTER (WHERE dt_businessdate = {cutoff}), 0) AS DECIMAL(18,2)) AS overdue_principal_lm,
  CAST(coalesce(max(coalesce(f_overdue_interest, 0)) FILTER (WHERE dt_businessdate = {cutoff}), 0) AS DECIMAL(18,2)) AS overdue_interest_lm,
  CAST(CASE WHEN count(*) FILTER (WHERE dt_businessdate BETWEEN {start_6m} AND {cutoff} AND coalesce(i_dpd, 0) >= 30) > 0 THEN 1 ELSE 0 END AS INTEGER) AS ever_30_dpd_6m,
  CAST(coalesce(max(coalesce(i_dpd, 0)) FILTER (WHERE dt_businessdate BETWEEN {start_18m} AND {cutoff}), 0) AS INTEGER) AS max_dpd_18m,
  CAST(coalesce(max(coalesce(i_dpd, 0)) FILTER (WHERE dt_businessdate <= {cutoff}), 0) AS INTEGER) AS max_dpd_ever,
  CAST(CASE WHEN count(*) FILTER (WHERE npa_flag = 'Y') > 0 THEN 1 ELSE 0 END AS INTEGER) AS ever_npa,
  CAST(CASE WHEN count(*) FILTER (WHERE dt_businessdate <= {cutoff}
       AND (npa_flag IN ('SMA', 'DBT', 'SUB', 'LSS') OR coalesce(i_dpd, 0) >= 90)) > 0 THEN 1 ELSE 0 END AS INTEGER) AS ever_bucket
FROM status_monthly GROUP BY entity, sz_loan_account_no
