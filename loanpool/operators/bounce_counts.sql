-- Distinct due dates with a valid same-day bounce in the last 3, 6 and 12 months.
WITH b AS (
  SELECT DISTINCT entity, sz_loan_account_no, dt_installmentdue FROM presentations
  WHERE bounce_status_same_day = 'BOUNCE' AND tech_bounce_ind = 0 AND not_presented_ind = 'PRESENTED'
    AND manual_hold_ind = 'NO_HOLD' AND dt_installmentdue BETWEEN {start_12m} AND {cutoff})
SELECT entity, sz_loan_account_no,
  count(*) FILTER (WHERE dt_installmentdue >= {start_3m}) AS bounce_count_l3m,
  count(*) FILTER (WHERE dt_installmentdue >= {start_6m}) AS bounce_count_l6m,
  count(*) AS bounce_count_l12m
FROM b GROUP BY entity, sz_loan_account_no
