-- First tranche's constitution, officer and date, with the tranche count.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY entity, sz_loan_account_no ORDER BY i_tranch_srno) AS rn,
         count(*) OVER (PARTITION BY entity, sz_loan_account_no) AS tranche_count
  FROM disbursements)
SELECT entity, sz_loan_account_no, constitution, sz_rm_name, dt_disb_date AS first_disb_date, tranche_count
FROM r WHERE rn = 1
