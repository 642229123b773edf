-- Latest snapshot on or before the cutoff.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY entity, sz_loan_account_no ORDER BY dt_businessdate DESC) AS rn
  FROM status_monthly WHERE dt_businessdate <= {cutoff})
SELECT entity, sz_loan_account_no, dt_businessdate AS snapshot_date, loan_status, npa_flag, i_dpd, balance_tenure,
       i_no_of_paid_emi, total_principal_outstanding
FROM r WHERE rn = 1
