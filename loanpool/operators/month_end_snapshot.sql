-- The snapshot dated at the cutoff, one per loan.
SELECT DISTINCT entity, sz_loan_account_no, i_dpd, npa_flag, balance_tenure, f_overdue_principal, f_overdue_interest,
  CAST(f_overdue_principal + f_future_principal AS DECIMAL(18,2)) AS pos_month_end
FROM status_monthly WHERE dt_businessdate = {cutoff}
