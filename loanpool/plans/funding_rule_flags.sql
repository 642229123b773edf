-- Funder, assignment and refinance tag rules of each buyer.
SELECT entity, sz_loan_account_no,
  coalesce(sz_funder_status IS NULL AND direct_assignment IS NULL AND sz_nabard_name IS NULL AND refinance_scheme IS NULL
    AND sz_funder_name IS NULL AND upper(coalesce(nhb, '')) NOT LIKE '%NHB%', false) AS bajaj_unfunded,
  coalesce(upper(coalesce(sz_funder_status, '')) <> 'A' AND direct_assignment IS NULL AND refinance_scheme IS NULL
    AND sz_nabard_name IS NULL AND nhb IS NULL AND sz_funder_name IS NULL, false) AS abfl_unfunded_he,
  coalesce(upper(coalesce(sz_funder_status, '')) <> 'A' AND direct_assignment IS NULL AND refinance_scheme IS NULL
    AND sz_nabard_name IS NULL AND upper(coalesce(nhb, '')) NOT LIKE '%NHB%' AND sz_funder_name IS NULL, false)
    AS abfl_unfunded_msme
FROM loans
