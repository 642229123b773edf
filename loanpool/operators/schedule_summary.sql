-- Stored schedule bounds and instalments due by the cutoff.
SELECT entity, sz_loan_account_no,
  min(dt_installmentdue) AS first_due_date, max(dt_installmentdue) AS last_due_date,
  CAST(max(i_installment_no) AS INTEGER) AS max_installment_no,
  CAST(max(i_installment_no) FILTER (WHERE dt_installmentdue <= {cutoff}) AS INTEGER) AS emis_due_by_cutoff
FROM installments GROUP BY entity, sz_loan_account_no
