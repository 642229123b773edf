WITH bounces AS (
  SELECT DISTINCT entity, sz_loan_account_no, dt_installmentdue FROM presentations
  WHERE bounce_status_same_day = 'BOUNCE' AND tech_bounce_ind = 0 AND not_presented_ind = 'PRESENTED'
    AND manual_hold_ind = 'NO_HOLD' AND dt_installmentdue <= {cutoff}),
snapshots AS (
  SELECT DISTINCT entity, sz_loan_account_no, dt_businessdate, i_dpd, total_principal_outstanding FROM status_monthly
  WHERE dt_businessdate <= {cutoff}),
outcomes AS (
  SELECT b.*, max(s.dt_businessdate) FILTER (s.dt_businessdate < b.dt_installmentdue) AS snapshot_date,
    max(s.i_dpd) FILTER (s.dt_businessdate BETWEEN b.dt_installmentdue AND b.dt_installmentdue + INTERVAL 3 MONTH) AS peak_dpd_after
  FROM bounces b LEFT JOIN snapshots s ON s.entity = b.entity AND s.sz_loan_account_no = b.sz_loan_account_no
  GROUP BY ALL)
SELECT o.entity, o.sz_loan_account_no, o.dt_installmentdue, o.snapshot_date, s.i_dpd AS dpd_before,
  s.total_principal_outstanding AS principal_before, o.peak_dpd_after,
  coalesce(o.peak_dpd_after >= 30 AND coalesce(s.i_dpd, 0) < 30, false) AS fell_behind
FROM outcomes o LEFT JOIN snapshots s ON s.entity = o.entity AND s.sz_loan_account_no = o.sz_loan_account_no AND s.dt_businessdate = o.snapshot_date
