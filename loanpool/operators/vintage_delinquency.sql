-- Share of each disbursement quarter's loans that were ever 30 or more days past due, by month on book.
WITH aged AS (
  SELECT l.entity, l.sz_loan_account_no AS loan, CAST(date_trunc('quarter', l.first_disbursement_date) AS DATE) AS vintage,
    CAST(date_diff('month', l.first_disbursement_date, s.dt_businessdate) AS INTEGER) AS month_on_book, s.i_dpd
  FROM loans l JOIN status_monthly s USING (entity, sz_loan_account_no)
  WHERE l.first_disbursement_date IS NOT NULL AND s.dt_businessdate <= {cutoff}
),
months AS (SELECT entity, vintage, month_on_book, count(DISTINCT loan) AS observed_loans FROM aged WHERE month_on_book >= 0 GROUP BY ALL),
sizes AS (
  SELECT entity, CAST(date_trunc('quarter', first_disbursement_date) AS DATE) AS vintage, count(*) AS vintage_loans
  FROM loans WHERE first_disbursement_date IS NOT NULL GROUP BY ALL
),
late AS (SELECT DISTINCT entity, vintage, loan, month_on_book AS late_month FROM aged WHERE i_dpd >= 30 AND month_on_book >= 0)
SELECT m.entity, m.vintage, m.month_on_book, z.vintage_loans, m.observed_loans, count(DISTINCT l.loan) AS ever_30_loans,
  count(DISTINCT l.loan) * 100.0::DOUBLE / z.vintage_loans AS ever_30_pct
FROM months m JOIN sizes z USING (entity, vintage)
LEFT JOIN late l ON l.entity = m.entity AND l.vintage = m.vintage AND l.late_month <= m.month_on_book
GROUP BY m.entity, m.vintage, m.month_on_book, z.vintage_loans, m.observed_loans
