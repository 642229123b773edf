-- Repayment-conduct rules from delinquency and bounce history at the cutoff.
WITH d AS (
  SELECT entity, sz_loan_account_no,
    coalesce(max(coalesce(f_overdue_principal, 0)) FILTER (WHERE dt_businessdate = {cutoff}), 0) AS op,
    coalesce(max(coalesce(f_overdue_interest, 0)) FILTER (WHERE dt_businessdate = {cutoff}), 0) AS oi,
    count(*) FILTER (WHERE dt_businessdate BETWEEN {start_6m} AND {cutoff} AND coalesce(i_dpd, 0) >= 30) > 0 AS e30,
    coalesce(max(coalesce(i_dpd, 0)) FILTER (WHERE dt_businessdate BETWEEN {start_18m} AND {cutoff}), 0) AS m18,
    coalesce(max(coalesce(i_dpd, 0)) FILTER (WHERE dt_businessdate <= {cutoff}), 0) AS mever,
    count(*) FILTER (WHERE npa_flag = 'Y') > 0 AS npa,
    count(*) FILTER (WHERE dt_businessdate <= {cutoff}
      AND (npa_flag IN ('SMA', 'DBT', 'SUB', 'LSS') OR coalesce(i_dpd, 0) >= 90)) > 0 AS bucket
  FROM status_monthly GROUP BY entity, sz_loan_account_no),
b AS (
  SELECT entity, sz_loan_account_no, count(DISTINCT dt_installmentdue) AS b12 FROM presentations
  WHERE bounce_status_same_day = 'BOUNCE' AND tech_bounce_ind = 0 AND not_presented_ind = 'PRESENTED'
    AND manual_hold_ind = 'NO_HOLD' AND dt_installmentdue BETWEEN {start_12m} AND {cutoff}
  GROUP BY entity, sz_loan_account_no),
r AS (SELECT DISTINCT loan_number FROM restructures WHERE universe_mapping_rest_saha = 'Restructuring')
SELECT l.entity, l.sz_loan_account_no,
  l.sz_loan_account_no NOT IN (SELECT loan_number FROM r) AND upper(coalesce(l.c_cov_morat, 'N')) <> 'Y'
    AND NOT coalesce(d.npa, false) AND NOT coalesce(d.bucket, false) AS never_adverse,
  NOT coalesce(d.e30, false) AND coalesce(d.m18, 0) < 30 AND coalesce(d.op, 0) <= 1000 AND coalesce(d.oi, 0) <= 1000
    AS bajaj_dpd_ok,
  coalesce(d.op, 0) = 0 AND coalesce(d.oi, 0) = 0 AS overdue_zero,
  coalesce(d.mever, 0) < 90 AS peak_ever_ok,
  coalesce(d.m18, 0) < 30 AS dpd_18m_ok,
  coalesce(b.b12, 0) = 0 AS no_bounce_12m
FROM loans l
LEFT JOIN d ON d.entity = l.entity AND d.sz_loan_account_no = l.sz_loan_account_no
LEFT JOIN b ON b.entity = l.entity AND b.sz_loan_account_no = l.sz_loan_account_no
