-- Loan numbers occurring more than once, across both books.
WITH s AS (
  SELECT count(*) AS total_rows,
    count(DISTINCT sz_loan_account_no) + CASE WHEN count(*) FILTER (WHERE sz_loan_account_no IS NULL) > 0 THEN 1 ELSE 0 END
      AS distinct_loans
  FROM loans)
SELECT total_rows, distinct_loans, total_rows - distinct_loans AS duplicate_rows, total_rows = distinct_loans AS passes
FROM s
