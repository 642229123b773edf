WITH eligible AS (
  SELECT entity, sz_loan_account_no FROM loans
  WHERE entity = 'CGHFL' AND loan_status = 'APPROVED' AND upper(c_final_disb_yn) = 'Y'
    AND (regexp_matches(upper(sz_product_desc), 'LAP|HOME EQUITY')
         OR regexp_matches(upper(sz_portfolio_desc), 'HE|HOME EQUITY|HOUSING LOAN EQUITY'))
),
due AS (
  SELECT i.*, date_trunc('month', i.dt_installmentdue) AS due_month,
         row_number() OVER (PARTITION BY i.sz_loan_account_no, date_trunc('month', i.dt_installmentdue)
                            ORDER BY i.i_installment_no DESC) AS from_last
  FROM installments i JOIN eligible USING (entity, sz_loan_account_no)
  WHERE i.dt_installmentdue > {cutoff}
),
months AS (
  SELECT CAST(due_month AS DATE) AS due_month, count(DISTINCT sz_loan_account_no) AS loans,
         coalesce(sum(principal_amt), 0) AS principal_due, coalesce(sum(interest_amt), 0) AS interest_due,
         coalesce(sum(f_closing_bal) FILTER (WHERE from_last = 1), 0) AS closing_balance
  FROM due GROUP BY 1
)
SELECT due_month, loans, principal_due, interest_due, principal_due + interest_due AS total_due, closing_balance,
       sum(principal_due) OVER (ORDER BY due_month) AS cumulative_principal
FROM months
