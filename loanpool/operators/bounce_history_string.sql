-- Bounce strings per loan with presentations: B/C from the 3-day status of numbered instalments, newest
-- first (the latest twelve due from a year before the run date, and all of them), and B/NB from the
-- same-day status over the last twelve months to the cutoff, oldest first.
WITH p AS (
  SELECT entity, sz_loan_account_no, dt_installmentdue AS d, i_installment_no AS n,
    CASE WHEN upper(bounce_status_3_day) = 'BOUNCE' THEN 'B' ELSE 'C' END AS c3,
    CASE WHEN upper(bounce_status_same_day) = 'BOUNCE' THEN 'B' ELSE 'NB' END AS cs
  FROM presentations
),
recent AS (
  SELECT entity, sz_loan_account_no, d, n, c3,
    row_number() OVER (PARTITION BY entity, sz_loan_account_no ORDER BY d DESC, n DESC, c3 DESC) AS rk
  FROM p WHERE n IS NOT NULL AND d >= {as_of} - INTERVAL 12 MONTH
),
recent_str AS (
  SELECT entity, sz_loan_account_no, string_agg(c3, '-' ORDER BY d DESC, n DESC, c3 DESC) AS s
  FROM recent WHERE rk <= 12 GROUP BY entity, sz_loan_account_no
),
all_str AS (
  SELECT entity, sz_loan_account_no,
    string_agg(c3, '-' ORDER BY d DESC, n DESC, c3 DESC) FILTER (WHERE n IS NOT NULL) AS s_all,
    string_agg(cs, '-' ORDER BY d, n NULLS FIRST, cs) FILTER (WHERE d BETWEEN {start_12m} AND {cutoff}) AS s_same
  FROM p GROUP BY entity, sz_loan_account_no
)
SELECT a.entity, a.sz_loan_account_no, nullif(r.s, '') AS bounce_str_12m, nullif(a.s_all, '') AS bounce_str_all,
  nullif(a.s_same, '') AS bounce_string
FROM all_str a LEFT JOIN recent_str r ON r.entity = a.entity AND r.sz_loan_account_no = a.sz_loan_account_no
