-- Income considered, co-borrower count and organisation counts per application.
SELECT entity, sz_application_no,
  CAST(sum(final_income) FILTER (WHERE sz_appl_type_code = 'BORROWER'
       OR (sz_appl_type_code = 'COBORROWER' AND (c_incm_consid = 'Y' OR sz_appl_category_code = 'O'))) AS DECIMAL(18,2))
    AS income_at_application,
  nullif(count(*) FILTER (WHERE sz_appl_type_code = 'COBORROWER'), 0) AS count_co_applicant,
  count(*) FILTER (WHERE sz_appl_type_code = 'BORROWER' AND sz_appl_category_code = 'O') AS org_borrower_count,
  count(*) FILTER (WHERE sz_appl_type_code = 'COBORROWER' AND sz_appl_category_code = 'O') AS org_coborrower_count,
  count(*) FILTER (WHERE sz_appl_type_code = 'GUARANTOR' AND sz_appl_category_code = 'O') AS org_guarantor_count
FROM applicants GROUP BY entity, sz_application_no
