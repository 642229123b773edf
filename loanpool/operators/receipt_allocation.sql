WITH dues AS (
  SELECT sz_loan_account_no, i_installment_no, dt_installmentdue AS due_date, coalesce(principal_amt, 0) + coalesce(interest_amt, 0) AS due_amount
  FROM installments WHERE entity = 'CGHFL' AND dt_installmentdue BETWEEN DATE '2020-04-01' AND {cutoff}
    AND coalesce(principal_amt, 0) + coalesce(interest_amt, 0) > 0),
received AS (
  SELECT sz_loan_account_no, due_date AS receipt_date, sum(due_amount) AS amount FROM dues
  WHERE (sz_loan_account_no, due_date) IN (SELECT (sz_loan_account_no, dt_installmentdue) FROM presentations
    WHERE entity = 'CGHFL' AND bounce_status_same_month = 'CLEAR') GROUP BY ALL),
d AS (SELECT *, sum(due_amount) OVER (PARTITION BY sz_loan_account_no ORDER BY due_date, i_installment_no) AS till FROM dues),
r AS (SELECT *, sum(amount) OVER (PARTITION BY sz_loan_account_no ORDER BY receipt_date) AS till FROM received),
parts AS (
  SELECT d.*, r.receipt_date, CASE WHEN r.receipt_date IS NULL THEN 0
    ELSE least(d.till, r.till) - greatest(d.till - d.due_amount, r.till - r.amount) END AS paid
  FROM d LEFT JOIN r ON d.sz_loan_account_no = r.sz_loan_account_no AND r.till > d.till - d.due_amount AND r.till - r.amount < d.till)
SELECT sz_loan_account_no, i_installment_no, due_date, due_amount::DECIMAL(18,2) AS due_amount, receipt_date, paid::DECIMAL(18,2) AS paid,
  (due_amount - sum(paid) OVER (PARTITION BY sz_loan_account_no, i_installment_no, due_date))::DECIMAL(18,2) AS unpaid
FROM parts
