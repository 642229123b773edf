-- Pre-EMI advance total and positive-advance tranche count per loan.
SELECT entity, sz_loan_account_no,
  CAST(sum(coalesce(pre_emi_amt, 0)) AS DECIMAL(18,2)) AS total_advance_amt,
  count(*) FILTER (WHERE coalesce(pre_emi_amt, 0) > 0) AS no_advance_installments
FROM disbursements GROUP BY entity, sz_loan_account_no
