-- Live status, amount, sanction, tenure, NPA/DPD and restructure-flag rules.
SELECT entity, sz_loan_account_no,
  coalesce(upper(loan_status) = 'APPROVED' AND upper(c_final_disb_yn) = 'Y' AND coalesce(principal_outstanding, 0) > 0, false) AS live,
  coalesce(loan_amount_with_insurance, 0) >= 300000 AS min_amount,
  CASE WHEN coalesce(loan_amount_with_insurance, 0) <= 3000000 THEN coalesce(i_tenor, 9999) <= 180
       ELSE coalesce(i_tenor, 9999) <= 240 END AS bajaj_tenure,
  coalesce(f_sanctioned_amt, 0) BETWEEN 300000 AND 20000000 AS sanction_range,
  coalesce(balance_tenure, 9999) <= 174 AS balance_tenure_ok,
  coalesce(i_tenor, 9999) <= 180 AS original_tenure_ok,
  upper(coalesce(npa_flag, 'N')) = 'N' AND coalesce(i_cur_dpd, 0) < 30 AS current_status_ok,
  upper(coalesce(c_cov_restructure, 'N')) <> 'Y' AS not_restructured_flag
FROM loans
