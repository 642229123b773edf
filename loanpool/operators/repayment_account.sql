SELECT a.entity, a.sz_application_no, a.i_applicant_id, a.sz_appl_type_code, b.sz_bank_name, b.sz_branch_name, b.sz_ifsc, b.sz_account_no,
  b.c_use_for_repayment_yn, b.i_srno
FROM applicants a LEFT JOIN (
  SELECT * FROM bank_accounts QUALIFY row_number() OVER (PARTITION BY entity, i_applicant_id
    ORDER BY coalesce(upper(c_use_for_repayment_yn) = 'Y', false) DESC, c_use_for_repayment_yn IS NULL, i_srno, sz_account_no DESC) = 1) b
  ON b.entity = a.entity AND b.i_applicant_id = regexp_replace(a.i_applicant_id, '^[IK]', '')
