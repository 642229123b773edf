-- Twelve months of DPD, oldest first, with 30+ counts.
SELECT entity, sz_loan_account_no,
  string_agg(CAST(coalesce(i_dpd, 0) AS VARCHAR), '-' ORDER BY dt_businessdate, coalesce(i_dpd, 0)) AS dpd_string,
  count(*) FILTER (WHERE i_dpd >= 30 AND dt_businessdate >= {start_6m}) AS times_30_plus_l6m,
  count(*) FILTER (WHERE i_dpd >= 30) AS times_30_plus_l12m
FROM status_monthly WHERE dt_businessdate BETWEEN {start_12m} AND {cutoff}
GROUP BY entity, sz_loan_account_no
