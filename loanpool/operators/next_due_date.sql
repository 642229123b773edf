-- Earliest instalment due on or after the run date.
SELECT entity, sz_loan_account_no, min(dt_installmentdue) AS next_due_date,
  CAST(arg_min(i_installment_no, (dt_installmentdue, i_installment_no)) AS INTEGER) AS next_installment_no
FROM installments WHERE dt_installmentdue >= {as_of}
GROUP BY entity, sz_loan_account_no
