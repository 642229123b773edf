-- Each loan's newest month-end snapshot, whatever its date.
SELECT entity, sz_loan_account_no, dt_businessdate, sz_customer_no, loan_status, npa_flag, i_dpd, balance_tenure,
       total_principal_outstanding
FROM (SELECT *, row_number() OVER (PARTITION BY entity, sz_loan_account_no ORDER BY dt_businessdate DESC) AS rn
      FROM status_monthly) t
WHERE rn = 1
