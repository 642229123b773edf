-- Small-business screening universe: approved, fully disbursed, MSME product or portfolio.
SELECT entity, sz_loan_account_no, sz_application_no, sz_customer_no, sz_product_desc
FROM loans
WHERE loan_status = 'APPROVED'
  AND upper(c_final_disb_yn) = 'Y'
  AND (upper(sz_product_desc) LIKE '%MSME%' OR upper(sz_portfolio_desc) LIKE '%MSME%')
