-- Valid same-day bounces and raw grace-period bounce rows in two windows.
WITH p AS (
  SELECT *, dt_installmentdue >= {start_6m} AS in_a,
    (bounce_status_same_day = 'BOUNCE' AND tech_bounce_ind = 0 AND not_presented_ind = 'PRESENTED'
     AND manual_hold_ind = 'NO_HOLD') AS valid
  FROM presentations WHERE dt_installmentdue BETWEEN {start_12m} AND {cutoff})
SELECT entity, sz_loan_account_no,
  count(DISTINCT dt_installmentdue) FILTER (WHERE in_a AND valid) AS same_day_l6m,
  count(*) FILTER (WHERE in_a AND bounce_status_3_day = 'BOUNCE') AS three_day_l6m,
  count(*) FILTER (WHERE in_a AND bounce_status_5_day = 'BOUNCE') AS five_day_l6m,
  count(*) FILTER (WHERE in_a AND bounce_status_same_month = 'BOUNCE') AS same_month_l6m,
  count(DISTINCT dt_installmentdue) FILTER (WHERE NOT in_a AND valid) AS same_day_m7_12,
  count(*) FILTER (WHERE NOT in_a AND bounce_status_3_day = 'BOUNCE') AS three_day_m7_12,
  count(*) FILTER (WHERE NOT in_a AND bounce_status_5_day = 'BOUNCE') AS five_day_m7_12,
  count(*) FILTER (WHERE NOT in_a AND bounce_status_same_month = 'BOUNCE') AS same_month_m7_12
FROM p GROUP BY entity, sz_loan_account_no
