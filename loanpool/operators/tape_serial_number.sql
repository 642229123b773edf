-- Home-equity universe loans of the home-equity book numbered 1..N in loan-number order.
SELECT sz_loan_account_no, row_number() OVER (ORDER BY sz_loan_account_no) AS sl_no
FROM loans
WHERE entity = 'CGHFL' AND loan_status = 'APPROVED'
  AND upper(c_final_disb_yn) = 'Y'
  AND (upper(sz_product_desc) LIKE '%LAP%' OR upper(sz_product_desc) LIKE '%HOME EQUITY%'
       OR upper(sz_portfolio_desc) LIKE '%HE%' OR upper(sz_portfolio_desc) LIKE '%HOME EQUITY%'
       OR upper(sz_portfolio_desc) LIKE '%HOUSING LOAN EQUITY%')
