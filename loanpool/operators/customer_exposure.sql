-- Customer-level POS and loan-row counts by customer number, tax id and unique id.
WITH j AS (
  SELECT l.entity, l.sz_loan_account_no, a.i_applicant_id, l.sz_customer_no AS loan_cust, l.principal_outstanding,
         a.sz_customer_no AS app_cust, coalesce(a.sz_id2, a.sz_panno) AS pan_key, a.sz_ucic
  FROM loans l JOIN applicants a
    ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER')
SELECT entity, sz_loan_account_no, i_applicant_id,
  CAST(sum(principal_outstanding) OVER (PARTITION BY entity, loan_cust) AS DECIMAL(18,2)) AS customer_level_pos,
  count(*) OVER (PARTITION BY entity, app_cust) AS cust_no_lanscount,
  count(*) OVER (PARTITION BY entity, pan_key) AS pan_lanscount,
  count(*) OVER (PARTITION BY entity, sz_ucic) AS ucic_lanscount
FROM j
