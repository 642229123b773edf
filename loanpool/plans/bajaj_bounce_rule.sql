-- Bounce norms by months on book.
WITH c AS (
  SELECT entity, sz_application_no,
    arg_max(dt_cersai, (coalesce(a_i_tot_valuation, 0), dt_cersai)) FILTER (WHERE dt_cersai IS NOT NULL) AS dt_cersai
  FROM assets WHERE sz_application_no IS NOT NULL GROUP BY entity, sz_application_no),
m AS (
  SELECT l.entity, l.sz_loan_account_no,
    CAST(coalesce(ceil(CAST({as_of} - coalesce(c.dt_cersai, l.first_disbursement_date) AS DOUBLE) / 30.44), 0) AS INTEGER) AS mob
  FROM loans l LEFT JOIN c ON c.entity = l.entity AND c.sz_application_no = l.sz_application_no),
b AS (
  SELECT entity, sz_loan_account_no,
    count(DISTINCT dt_installmentdue) FILTER (WHERE dt_installmentdue >= {start_3m}) AS b3,
    count(DISTINCT dt_installmentdue) FILTER (WHERE dt_installmentdue >= {start_6m}) AS b6,
    count(DISTINCT dt_installmentdue) AS b12
  FROM presentations
  WHERE bounce_status_same_day = 'BOUNCE' AND tech_bounce_ind = 0 AND not_presented_ind = 'PRESENTED'
    AND manual_hold_ind = 'NO_HOLD' AND dt_installmentdue BETWEEN {start_12m} AND {cutoff}
  GROUP BY entity, sz_loan_account_no)
SELECT m.entity, m.sz_loan_account_no, m.mob,
  (m.mob <= 6 AND coalesce(b6, 0) = 0)
  OR (m.mob > 6 AND m.mob <= 12 AND coalesce(b3, 0) = 0 AND coalesce(b6, 0) <= 1)
  OR (m.mob > 12 AND coalesce(b3, 0) = 0 AND coalesce(b6, 0) <= 1 AND coalesce(b12, 0) <= 2) AS bounce_ok
FROM m LEFT JOIN b ON b.entity = m.entity AND b.sz_loan_account_no = m.sz_loan_account_no
