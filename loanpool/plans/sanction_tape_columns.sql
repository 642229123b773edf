-- Party, address, collateral, document, tranche, schedule and money columns of the whole-book sanction
-- tape (home-equity universe loans of the home-equity book that have an application), from the raw extracts.
WITH tape_loans AS (
  SELECT l.*, a.sanction_amount AS app_sanction_amount, a.foir_wo_insurance, a.total_eligible_income
  FROM loans l JOIN applications a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
  WHERE l.entity = 'CGHFL' AND l.loan_status = 'APPROVED' AND upper(l.c_final_disb_yn) = 'Y'
    AND (upper(l.sz_product_desc) LIKE '%LAP%' OR upper(l.sz_product_desc) LIKE '%HOME EQUITY%'
         OR upper(l.sz_portfolio_desc) LIKE '%HE%' OR upper(l.sz_portfolio_desc) LIKE '%HOME EQUITY%'
         OR upper(l.sz_portfolio_desc) LIKE '%HOUSING LOAN EQUITY%')
),
ranked AS (
  SELECT entity, sz_application_no, coalesce(person_name, sz_org_name) AS name, sz_relation_to_main_applicant,
    dt_birth_date, nullif(trim(coalesce(sz_id2, sz_panno)), '') AS pan,
    row_number() OVER (PARTITION BY entity, sz_application_no
                       ORDER BY CASE WHEN sz_appl_type_code = 'BORROWER' THEN 0 ELSE 1 END, i_applicant_id) AS seq
  FROM applicants
),
slots AS (
  SELECT entity, sz_application_no,
    max(name) FILTER (WHERE seq = 1) AS a1_name, max(pan) FILTER (WHERE seq = 1) AS a1_pan,
    max(dt_birth_date) FILTER (WHERE seq = 1) AS a1_dob,
    max(name) FILTER (WHERE seq = 2) AS a2_name, max(sz_relation_to_main_applicant) FILTER (WHERE seq = 2) AS a2_relation
  FROM ranked GROUP BY entity, sz_application_no
),
addr AS (
  SELECT * FROM (
    SELECT l.entity, l.sz_loan_account_no,
      trim(concat_ws(' ', coalesce(c.current_sz_address_1, ''), coalesce(c.current_sz_address_2, ''),
                     coalesce(c.current_sz_address_3, ''))) AS customer_address,
      c.current_city, c.current_sz_postal_code,
      row_number() OVER (PARTITION BY l.entity, l.sz_loan_account_no
        ORDER BY p.i_applicant_id NULLS FIRST,
                 trim(concat_ws(' ', coalesce(c.current_sz_address_1, ''), coalesce(c.current_sz_address_2, ''),
                                coalesce(c.current_sz_address_3, ''))) NULLS FIRST,
                 c.current_city NULLS FIRST, c.current_state NULLS FIRST, c.current_sz_postal_code NULLS FIRST) AS rk
    FROM tape_loans l
    JOIN applicants p ON p.entity = l.entity AND p.sz_application_no = l.sz_application_no
                     AND p.sz_appl_type_code = 'BORROWER'
    JOIN contacts c ON c.entity = p.entity AND c.sz_application_no = p.sz_application_no
                   AND c.i_applicant_id = p.i_applicant_id
  ) t WHERE rk = 1
),
top_asset AS (
  SELECT * FROM (
    SELECT entity, sz_application_no, i_asset_srno, a_i_tot_valuation, property_type,
      coalesce(is_under_construction, 'N') AS uc,
      CASE WHEN upper(trim(property_type)) LIKE '%PLOT%' OR upper(trim(sz_subtype)) LIKE '%PLOT%' THEN 'Y' ELSE 'N' END
        AS open_plot,
      row_number() OVER (PARTITION BY entity, sz_application_no
        ORDER BY (a_i_tot_valuation IS NOT NULL) DESC, coalesce(a_i_tot_valuation, 0) DESC,
                 coalesce(i_asset_srno, 2147483647) ASC,
                 property_type DESC NULLS LAST, property_subtype DESC NULLS LAST,
                 property_occupation DESC NULLS LAST, sz_cersai_sec_int_id DESC NULLS LAST,
                 dt_cersai DESC NULLS LAST, sz_postal_code DESC NULLS LAST) AS rk
    FROM assets WHERE sz_application_no IS NOT NULL
  ) t WHERE rk = 1
),
docs AS (
  SELECT entity, loan_acc_no,
    CASE WHEN count(*) FILTER (WHERE pending) > 0 THEN 'N' ELSE 'Y' END AS pdd_complete,
    string_agg(label, '; ' ORDER BY (document_name IS NULL), document_name, label) FILTER (WHERE pending) AS pending_docs
  FROM (
    SELECT entity, loan_acc_no, document_name,
      coalesce(upper(otc_pdd) = 'PDD' AND lower(trim(critical)) LIKE '%critical%' AND doc_receivd_flag IS NOT NULL
               AND upper(trim(doc_receivd_flag)) != 'YES', false) AS pending,
      coalesce(nullif(trim(document_name), ''), nullif(trim(document_desc), ''), 'Unknown Doc') AS label
    FROM loan_documents WHERE NOT coalesce(is_deleted, false)
  ) d GROUP BY entity, loan_acc_no
),
tranches AS (
  SELECT entity, sz_loan_account_no, sum(coalesce(pre_emi_amt, 0)) AS advance_amt,
    count(*) FILTER (WHERE coalesce(pre_emi_amt, 0) > 0) AS advance_installments,
    arg_min_null(constitution, i_tranch_srno) AS constitution
  FROM disbursements GROUP BY entity, sz_loan_account_no
),
due AS (
  SELECT entity, sz_loan_account_no, min(dt_installmentdue) AS emi_due_date
  FROM installments WHERE dt_installmentdue >= {as_of} GROUP BY entity, sz_loan_account_no
),
latest AS (
  SELECT entity, sz_loan_account_no, arg_max_null(f_overdue_principal, dt_businessdate) AS snapshot_overdue_principal
  FROM status_monthly GROUP BY entity, sz_loan_account_no
)
SELECT l.sz_loan_account_no, p.a1_name, p.a1_pan, p.a2_name, p.a2_relation, ad.customer_address, ad.current_city,
  ad.current_sz_postal_code, t.i_asset_srno AS asset_id, t.a_i_tot_valuation AS collateral_value, t.property_type,
  t.open_plot AS open_plot_flag, t.uc AS under_construction_flag,
  CASE WHEN coalesce(t.a_i_tot_valuation, 0) > 0
       THEN round(CAST(l.principal_outstanding AS DOUBLE) / CAST(t.a_i_tot_valuation AS DOUBLE) * 100.0, 2) END
    AS current_ltv_asset,
  coalesce(d.pdd_complete, 'Y') AS pdd_complete, nullif(d.pending_docs, '') AS pdd_pending_docs,
  tr.advance_amt, tr.advance_installments, du.emi_due_date, tr.constitution,
  coalesce(l.app_sanction_amount, l.f_sanctioned_amt) AS sanctioned_amount,
  round(TRY_CAST(l.foir_wo_insurance AS DECIMAL(10, 4)) / 100.0, 4) AS foir,
  TRY_CAST(l.total_eligible_income AS DECIMAL(18, 2)) * 12 AS annual_income,
  year({as_of}) - year(p.a1_dob) AS financial_applicant_age,
  coalesce(l.overdue_principal, la.snapshot_overdue_principal) AS overdue_principal_amt
FROM tape_loans l
LEFT JOIN slots p ON p.entity = l.entity AND p.sz_application_no = l.sz_application_no
LEFT JOIN addr ad ON ad.entity = l.entity AND ad.sz_loan_account_no = l.sz_loan_account_no
LEFT JOIN top_asset t ON t.entity = l.entity AND t.sz_application_no = l.sz_application_no
LEFT JOIN docs d ON d.entity = l.entity AND d.loan_acc_no = l.sz_loan_account_no
LEFT JOIN tranches tr ON tr.entity = l.entity AND tr.sz_loan_account_no = l.sz_loan_account_no
LEFT JOIN due du ON du.entity = l.entity AND du.sz_loan_account_no = l.sz_loan_account_no
LEFT JOIN latest la ON la.entity = l.entity AND la.sz_loan_account_no = l.sz_loan_account_no
