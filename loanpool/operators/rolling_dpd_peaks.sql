SELECT s.entity, s.sz_loan_account_no, s.dt_businessdate,
  max(CASE WHEN e.dt_businessdate >= s.dt_businessdate - INTERVAL 6 MONTH THEN coalesce(e.i_dpd, 0) END)::INT AS peak_6m,
  max(CASE WHEN e.dt_businessdate >= s.dt_businessdate - INTERVAL 12 MONTH THEN coalesce(e.i_dpd, 0) END)::INT AS peak_12m,
  max(CASE WHEN e.dt_businessdate >= s.dt_businessdate - INTERVAL 18 MONTH THEN coalesce(e.i_dpd, 0) END)::INT AS peak_18m
FROM (SELECT DISTINCT entity, sz_loan_account_no, dt_businessdate FROM status_monthly) s
JOIN status_monthly e ON e.entity = s.entity AND e.sz_loan_account_no = s.sz_loan_account_no AND e.dt_businessdate <= s.dt_businessdate
GROUP BY ALL
