-- Distinct approved, fully disbursed loans per entity and customer.
SELECT entity, sz_customer_no, count(DISTINCT sz_loan_account_no) AS number_of_active_loans
FROM loans WHERE loan_status = 'APPROVED' AND upper(c_final_disb_yn) = 'Y'
GROUP BY entity, sz_customer_no
