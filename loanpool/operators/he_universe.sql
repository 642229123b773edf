-- Home-equity screening universe: approved, fully disbursed, home-equity product or portfolio.
SELECT entity, sz_loan_account_no, sz_application_no, sz_customer_no, sz_product_desc
FROM loans
WHERE loan_status = 'APPROVED'
  AND upper(c_final_disb_yn) = 'Y'
  AND (upper(sz_product_desc) LIKE '%LAP%' OR upper(sz_product_desc) LIKE '%HOME EQUITY%'
       OR upper(sz_portfolio_desc) LIKE '%HE%' OR upper(sz_portfolio_desc) LIKE '%HOME EQUITY%'
       OR upper(sz_portfolio_desc) LIKE '%HOUSING LOAN EQUITY%')
