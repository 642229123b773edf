-- Seasoning days and months on book, anchored on the top registry date, else first disbursal.
WITH c AS (
  SELECT entity, sz_application_no,
    arg_max(dt_cersai, (coalesce(a_i_tot_valuation, 0), dt_cersai)) FILTER (WHERE dt_cersai IS NOT NULL) AS dt_cersai
  FROM assets WHERE sz_application_no IS NOT NULL GROUP BY entity, sz_application_no),
a AS (
  SELECT l.entity, l.sz_loan_account_no, coalesce(c.dt_cersai, l.first_disbursement_date) AS anchor
  FROM loans l LEFT JOIN c ON c.entity = l.entity AND c.sz_application_no = l.sz_application_no)
SELECT entity, sz_loan_account_no,
  CAST(coalesce({as_of} - anchor, 0) AS INTEGER) AS seasoning_days,
  CAST(coalesce(ceil(CAST({as_of} - anchor AS DOUBLE) / 30.44), 0) AS INTEGER) AS mob
FROM a
