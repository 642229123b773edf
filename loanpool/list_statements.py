"""SQL statements of the sale-list jobs, over the extracts and the supplied list under their own names."""

LOAN_ID_LIST = r"""
SELECT DISTINCT regexp_replace(trim(application_form_no), '^([0-9]+)\.0*$', '\1') AS sz_loan_account_no
FROM sale_list
WHERE length(regexp_replace(trim(application_form_no), '^([0-9]+)\.0*$', '\1')) >= 6
"""

# In the statements below ``loans`` means the listed ones.
LISTED_LOANS = f"""
WITH loans AS (
  SELECT * FROM main.loans WHERE sz_loan_account_no IN ({LOAN_ID_LIST})
)"""

UPLOAD_REFERENCE = LISTED_LOANS + """
SELECT l.sz_loan_account_no AS application_form_no, a.sz_customer_no AS customer_id,
       CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS middle_name, CAST(NULL AS VARCHAR) AS last_name,
       CAST(NULL AS VARCHAR) AS relationship, CAST(NULL AS VARCHAR) AS mobile_no, CAST(NULL AS VARCHAR) AS landline_no,
       CAST(NULL AS VARCHAR) AS knowing_since_years, CAST(NULL AS VARCHAR) AS address
FROM loans l JOIN applicants a
  ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER'
WHERE l.entity = 'CGHFL'
"""

UPLOAD_MANAGEMENT = LISTED_LOANS + """
SELECT l.sz_loan_account_no AS application_form_no, a.sz_customer_no AS customer_id,
       CAST(NULL AS VARCHAR) AS salutation, CAST(NULL AS VARCHAR) AS stakeholder_name,
       CAST(NULL AS VARCHAR) AS management_type, CAST(NULL AS VARCHAR) AS date_of_birth,
       CAST(NULL AS VARCHAR) AS email_id, CAST(NULL AS VARCHAR) AS mobile_no, CAST(NULL AS VARCHAR) AS pan_no
FROM loans l JOIN applicants a
  ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no AND a.sz_appl_type_code = 'BORROWER'
WHERE l.entity = 'CGHFL'
"""

UPLOAD_DISBURSAL_SCHEDULE = LISTED_LOANS + """
SELECT d.sz_loan_account_no AS application_form_no, d.i_tranch_srno,
       count(*) OVER (PARTITION BY d.sz_loan_account_no) AS no_of_disbursal,
       d.dt_disb_date AS date_of_disbursal, d.loan_purpose AS description, d.f_tranche_amt AS amount
FROM disbursements d
WHERE d.entity = 'CGHFL' AND d.sz_loan_account_no IN (SELECT sz_loan_account_no FROM loans WHERE entity = 'CGHFL')
"""

UPLOAD_INSTALLMENT = LISTED_LOANS + """
SELECT i.sz_loan_account_no AS application_form_no, i.i_installment_no AS installment_no,
       i.dt_installmentdue AS installment_date, i.principal_amt + i.interest_amt AS installment_amount,
       i.principal_amt AS principal_amount, i.interest_amt AS interest_amount, i.f_closing_bal AS closing_pos
FROM installments i
WHERE i.entity = 'CGHFL' AND i.sz_loan_account_no IN (SELECT sz_loan_account_no FROM loans WHERE entity = 'CGHFL')
"""

UPLOAD_DEAL = LISTED_LOANS + """, he_loans AS (SELECT * FROM loans WHERE entity = 'CGHFL'),
occupation AS (
  SELECT entity, sz_application_no, sz_primary_occupation FROM applicants WHERE sz_appl_type_code = 'BORROWER'
),
tranches AS (
  SELECT entity, sz_loan_account_no, arg_min_null(sz_rm_name, i_tranch_srno) AS sz_rm_name,
         count(*) FILTER (WHERE coalesce(pre_emi_amt, 0) > 0) AS advance_count
  FROM disbursements GROUP BY entity, sz_loan_account_no
),
due AS (
  SELECT entity, sz_loan_account_no, min(dt_installmentdue) AS next_due_date
  FROM installments WHERE dt_installmentdue >= DATE '2026-05-06' GROUP BY entity, sz_loan_account_no
),
top_asset AS (
  SELECT * FROM (
    SELECT entity, sz_application_no, a_i_tot_valuation, sz_cersai_sec_int_id,
      row_number() OVER (PARTITION BY entity, sz_application_no
        ORDER BY (a_i_tot_valuation IS NOT NULL) DESC, coalesce(a_i_tot_valuation, 0) DESC,
                 coalesce(i_asset_srno, 2147483647) ASC,
                 property_type DESC NULLS LAST, property_subtype DESC NULLS LAST,
                 property_occupation DESC NULLS LAST, sz_cersai_sec_int_id DESC NULLS LAST,
                 dt_cersai DESC NULLS LAST, sz_postal_code DESC NULLS LAST) AS rk
    FROM assets WHERE sz_application_no IS NOT NULL
  ) t WHERE rk = 1
)
SELECT l.sz_loan_account_no AS application_form_no, a.branch, t.sz_rm_name AS relationship_officer,
  'Home Equity' AS product, CAST(NULL AS VARCHAR) AS scheme, ta.a_i_tot_valuation AS asset_cost, 1 AS no_of_asset,
  CAST(NULL AS DECIMAL(18, 2)) AS requested_loan_amount, l.f_curr_interestrate / 100.0 AS final_rate,
  o.sz_primary_occupation AS sector_type, CAST(NULL AS VARCHAR) AS loan_purpose, d.next_due_date,
  l.installment_start_date AS repay_effective_date, coalesce(t.advance_count, 0) AS no_of_advance_installment,
  CAST(NULL AS VARCHAR) AS interest_compounding_frequency, 'M' AS frequency, l.i_tenor AS tenure,
  l.sz_repayment_mode AS repayment_mode, 'EMI' AS installment_type, CAST(NULL AS VARCHAR) AS credit_period_days,
  'NACH' AS installment_mode, 'M' AS interest_frequency, CAST(NULL AS VARCHAR) AS business_type,
  CAST(NULL AS VARCHAR) AS anchor_id, CAST(NULL AS VARCHAR) AS dealer_id, CAST(NULL AS VARCHAR) AS vendor_id,
  a.sanction_date AS sanction_validity_date, l.f_sanctioned_amt AS deal_sanction_amount,
  CAST(NULL AS VARCHAR) AS crm_no, l.sz_customer_no AS external_customer_id, CAST(NULL AS VARCHAR) AS card_no,
  CAST(NULL AS VARCHAR) AS field_1, CAST(NULL AS VARCHAR) AS los_scheme_name, CAST(NULL AS VARCHAR) AS merchant_id,
  'Y' AS fi_verification, 'Y' AS tech_verification, 'Y' AS legal_verification,
  ta.sz_cersai_sec_int_id AS cersai_id
FROM he_loans l
JOIN applications a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
LEFT JOIN occupation o ON o.entity = l.entity AND o.sz_application_no = l.sz_application_no
LEFT JOIN tranches t ON t.entity = l.entity AND t.sz_loan_account_no = l.sz_loan_account_no
LEFT JOIN due d ON d.entity = l.entity AND d.sz_loan_account_no = l.sz_loan_account_no
LEFT JOIN top_asset ta ON ta.entity = l.entity AND ta.sz_application_no = l.sz_application_no
"""

UPLOAD_ADDRESS = LISTED_LOANS + """
SELECT l.sz_loan_account_no AS application_form_no, a.sz_customer_no AS customer_id, 'CURRENT' AS address_type,
  c.current_sz_address_1 AS address_line1, c.current_sz_address_2 AS address_line2,
  c.current_sz_address_3 AS address_line3, 'INDIA' AS country, CAST(NULL AS VARCHAR) AS state_id,
  CAST(NULL AS VARCHAR) AS district_id, CAST(NULL AS VARCHAR) AS tehsil, c.current_sz_postal_code AS pincode,
  CAST(NULL AS VARCHAR) AS landmark, CAST(NULL AS VARCHAR) AS area, c.current_city AS city,
  CAST(NULL AS VARCHAR) AS address_category, CAST(NULL AS VARCHAR) AS ownership_type,
  CAST(NULL AS VARCHAR) AS residence_duration, 'Y' AS correspondence_address_flag, c.current_state AS state,
  CAST(NULL AS VARCHAR) AS district
FROM loans l
JOIN applicants a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
JOIN contacts c ON c.entity = a.entity AND c.sz_application_no = a.sz_application_no
               AND c.i_applicant_id = a.i_applicant_id
WHERE l.entity = 'CGHFL'
"""

UPLOAD_CUSTOMER = LISTED_LOANS + """, top_asset AS (
  SELECT * FROM (
    SELECT entity, sz_application_no, sz_cersai_sec_int_id,
      row_number() OVER (PARTITION BY entity, sz_application_no
        ORDER BY (a_i_tot_valuation IS NOT NULL) DESC, coalesce(a_i_tot_valuation, 0) DESC,
                 coalesce(i_asset_srno, 2147483647) ASC,
                 property_type DESC NULLS LAST, property_subtype DESC NULLS LAST,
                 property_occupation DESC NULLS LAST, sz_cersai_sec_int_id DESC NULLS LAST,
                 dt_cersai DESC NULLS LAST, sz_postal_code DESC NULLS LAST) AS rk
    FROM assets WHERE sz_application_no IS NOT NULL
  ) t WHERE rk = 1
),
parties AS (
  SELECT p.*, regexp_replace(p.sz_cibil_score, '^\\s+|\\s+$', '', 'g') AS score_text
  FROM applicants p
)
SELECT l.sz_loan_account_no AS application_form_no, p.sz_customer_no AS customer_id,
  p.sz_appl_type_code AS applicant_type, p.sz_appl_category_code AS applicant_category,
  CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS group_type, CAST(NULL AS VARCHAR) AS group_name,
  p.sz_first_name AS individual_name, CAST(NULL AS VARCHAR) AS middle_name, p.sz_last_name AS last_name,
  p.c_gender AS gender, 'INDIVIDUAL' AS individual_category,
  coalesce(p.sz_salary_typ, p.sz_org_constitution) AS constitution, CAST(NULL AS VARCHAR) AS father_husband_name,
  p.dt_birth_date AS birth_date, coalesce(c.sz_email_id1, c.sz_email) AS email,
  CAST(NULL AS VARCHAR) AS marital_status, coalesce(p.sz_id2, p.sz_panno) AS pan_no,
  CAST(NULL AS VARCHAR) AS driving_license_number, CAST(NULL AS VARCHAR) AS industry,
  CAST(NULL AS VARCHAR) AS sub_industry, p.sz_voter_id AS voter_id_number, CAST(NULL AS VARCHAR) AS passport_number,
  p.sz_uid_no AS aadhaar_uid_no, p.sz_relation_to_main_applicant AS other_relationship,
  CAST(NULL AS VARCHAR) AS educational_detail, CAST(NULL AS VARCHAR) AS residential_status,
  CAST(NULL AS VARCHAR) AS citizenship, CAST(NULL AS VARCHAR) AS registration_no,
  CAST(NULL AS VARCHAR) AS business_segment, CAST(NULL AS VARCHAR) AS tin_no,
  CAST(NULL AS VARCHAR) AS existing_customer, CAST(NULL AS VARCHAR) AS mother_name,
  CAST(NULL AS VARCHAR) AS customer_risk_category, CAST(NULL AS VARCHAR) AS insurance_flag,
  CASE WHEN regexp_matches(p.score_text, '^[+-]?[0-9]+$') THEN TRY_CAST(p.score_text AS INTEGER) END AS cibil_score,
  CAST(NULL AS VARCHAR) AS ckyc_no, CAST(NULL AS VARCHAR) AS tan_no, CAST(NULL AS VARCHAR) AS religion,
  p.final_income AS income, t.sz_cersai_sec_int_id AS cersai_id, CAST(NULL AS VARCHAR) AS caste,
  p.sz_primary_occupation AS occupation
FROM loans l
JOIN parties p ON p.entity = l.entity AND p.sz_application_no = l.sz_application_no
JOIN applications a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
LEFT JOIN contacts c ON c.entity = p.entity AND c.sz_application_no = p.sz_application_no
                    AND c.i_applicant_id = p.i_applicant_id
LEFT JOIN top_asset t ON t.entity = l.entity AND t.sz_application_no = l.sz_application_no
WHERE l.entity = 'CGHFL'
"""

UPLOAD_ASSET = LISTED_LOANS + """
SELECT l.sz_loan_account_no AS application_form_no,
  CAST(NULL AS VARCHAR) AS product_type,
  1 AS quantity,
  s.a_i_tot_valuation AS price,
  CAST(NULL AS VARCHAR) AS tax_amount,
  CAST(NULL AS VARCHAR) AS invoice_amount,
  CAST(NULL AS VARCHAR) AS invoice_no,
  CAST(NULL AS VARCHAR) AS invoice_location,
  CAST(NULL AS VARCHAR) AS due_date,
  CAST(NULL AS VARCHAR) AS asset_type,
  CAST(NULL AS VARCHAR) AS machine_description,
  CAST(NULL AS VARCHAR) AS machine_cost,
  CAST(NULL AS VARCHAR) AS discount,
  CAST(NULL AS VARCHAR) AS machine_value,
  CAST(NULL AS VARCHAR) AS machine_security_margin,
  CAST(NULL AS VARCHAR) AS machine_make,
  CAST(NULL AS VARCHAR) AS machine_model,
  CAST(NULL AS VARCHAR) AS machine_type,
  CAST(NULL AS VARCHAR) AS machinery_owner,
  CAST(NULL AS VARCHAR) AS year_of_manufacturing,
  CAST(NULL AS VARCHAR) AS identification_number,
  CAST(NULL AS VARCHAR) AS asset_nature,
  CAST(NULL AS VARCHAR) AS manufacturer,
  CAST(NULL AS VARCHAR) AS supplier,
  CAST(NULL AS VARCHAR) AS invoice_date,
  CAST(NULL AS VARCHAR) AS security_type,
  s.sz_address_1 AS address_line1,
  CAST(NULL AS VARCHAR) AS address_line2,
  CAST(NULL AS VARCHAR) AS address_line3,
  'INDIA' AS country,
  s.state AS state,
  s.city AS district_city,
  CAST(NULL AS VARCHAR) AS tehsil,
  s.sz_postal_code AS pincode,
  CAST(NULL AS VARCHAR) AS standard,
  CAST(NULL AS VARCHAR) AS property_description,
  CAST(NULL AS VARCHAR) AS property_owner,
  trim(concat_ws(', ', coalesce(s.sz_address_1, ''), coalesce(s.city, ''), coalesce(s.state, ''))) AS property_address,
  s.property_type AS property_type,
  CAST(NULL AS VARCHAR) AS property_title,
  s.property_occupation AS property_status,
  CAST(NULL AS VARCHAR) AS carpet_area,
  CAST(NULL AS VARCHAR) AS property_construction,
  CAST(NULL AS VARCHAR) AS property_area,
  s.a_i_tot_valuation AS property_value,
  CAST(NULL AS VARCHAR) AS document_value,
  CAST(NULL AS VARCHAR) AS technical_val1,
  CAST(NULL AS VARCHAR) AS technical_val2,
  CAST(NULL AS VARCHAR) AS valuation_method_id,
  s.a_i_tot_valuation AS valuation_amount,
  CAST(NULL AS VARCHAR) AS collateral_security_margin,
  CAST(NULL AS VARCHAR) AS asset_level,
  CAST(NULL AS VARCHAR) AS additional_construction,
  CAST(NULL AS VARCHAR) AS machine_collateral_cost,
  CAST(NULL AS VARCHAR) AS asset_collateral_class,
  CAST(NULL AS VARCHAR) AS reff_asset_id,
  CAST(NULL AS VARCHAR) AS urban_rural,
  CAST(NULL AS VARCHAR) AS asset_insurance,
  CAST(NULL AS VARCHAR) AS town
FROM loans l
JOIN assets s ON s.entity = l.entity AND s.sz_application_no = l.sz_application_no
WHERE l.entity = 'CGHFL'
"""

COAPPLICANT_KYC_TAPE = LISTED_LOANS + """, co AS (
  SELECT l.entity, l.sz_loan_account_no, a.sz_application_no, a.i_applicant_id, a.sz_customer_no, a.person_name,
    a.dt_birth_date, a.c_gender, a.sz_appl_category_code, a.sz_org_constitution, a.udyam_aadhar_number,
    coalesce(a.sz_id2, a.sz_panno) AS pan, a.sz_uid_no AS aadhaar, a.sz_voter_id AS voter,
    string_split(a.person_name, ' ') AS tokens,
    row_number() OVER (PARTITION BY l.entity, l.sz_loan_account_no ORDER BY a.i_applicant_id) AS seq
  FROM loans l
  JOIN applicants a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
                   AND a.sz_appl_type_code = 'COBORROWER'
  WHERE l.entity = 'CGHFL'
)
SELECT 'Co-Applicant ' || CAST(co.seq AS VARCHAR) AS coapplicant_no,
  coalesce(co.sz_loan_account_no, '') AS partner_lan, coalesce(co.sz_customer_no, '') AS cust_id,
  CASE WHEN co.person_name IS NULL THEN '' ELSE co.tokens[1] END AS first_name,
  CASE WHEN co.person_name IS NOT NULL AND len(co.tokens) - 1 >= 2 THEN co.tokens[2] ELSE '' END AS middle_name,
  CASE WHEN co.person_name IS NOT NULL AND len(co.tokens) - 1 >= 1 THEN co.tokens[-1] ELSE '' END AS last_name,
  '' AS salutation, '' AS short_name, '' AS mother_name, '' AS father_name,
  coalesce(strftime(co.dt_birth_date, '%d-%m-%Y'), '') AS date_of_birth, coalesce(co.c_gender, '') AS gender,
  '' AS marital_status,
  coalesce(CASE WHEN co.sz_appl_category_code = 'I' THEN 'Individual'
                WHEN upper(co.sz_org_constitution) IN ('PART', 'PARTNER', 'PAR', 'FIR') THEN 'Partnership'
                WHEN upper(co.sz_org_constitution) IN ('PROP', 'PROPR', 'SPR', 'PROPRIETOR') THEN 'Proprietorship'
                WHEN upper(co.sz_org_constitution) IN ('PVT', 'PRL', 'PRIVATE LIMITED') THEN 'Company'
                WHEN upper(co.sz_org_constitution) IN ('HUF', 'HNUF') THEN 'HUF'
                WHEN upper(co.sz_org_constitution) IN ('LLP', 'LIMITED LIABILITY') THEN 'LLP'
                WHEN upper(co.sz_org_constitution) = 'IND' THEN 'Individual'
                ELSE co.sz_org_constitution END, '') AS customer_type,
  coalesce(co.udyam_aadhar_number, '') AS udyam_aadhar_number, '' AS ckyc_details,
  CASE WHEN co.pan IS NOT NULL THEN 'PAN' WHEN co.aadhaar IS NOT NULL THEN 'AADHAAR'
       WHEN co.voter IS NOT NULL THEN 'VOTER ID' ELSE '' END AS id_type,
  trim(coalesce(co.pan, '') || CASE WHEN co.aadhaar IS NOT NULL THEN ' | ' || co.aadhaar ELSE '' END
       || CASE WHEN co.voter IS NOT NULL THEN ' | ' || co.voter ELSE '' END) AS id_numbers,
  'Current' AS address_type, '' AS building_no, '' AS flat_no, '' AS street,
  coalesce(c.current_sz_address_1, '') AS address_line_1, coalesce(c.current_sz_address_2, '') AS address_line_2,
  coalesce(c.current_sz_postal_code, '') AS pin_code,
  coalesce(CASE WHEN length(c.sz_mobile1) = 10 THEN c.sz_mobile1
                WHEN length(c.sz_mobile2) = 10 THEN c.sz_mobile2
                WHEN length(c.sz_mobile_no) = 10 THEN c.sz_mobile_no
                WHEN length(CAST(c.current_i_mobileno AS VARCHAR)) = 10 THEN CAST(c.current_i_mobileno AS VARCHAR)
           END, '') AS phone_number,
  coalesce(c.sz_email_id1, c.sz_email, '') AS customer_email
FROM co
LEFT JOIN contacts c ON c.entity = co.entity AND c.sz_application_no = co.sz_application_no
                    AND c.i_applicant_id = co.i_applicant_id
"""

SALE_LIST_RECONCILIATION = """
WITH listed AS (
  SELECT coalesce(trim(application_form_no), '') AS listed_no, count(*) AS times_listed FROM sale_list GROUP BY 1
)
SELECT s.listed_no, s.times_listed,
       CASE WHEN s.listed_no = '' THEN 'BLANK'
            WHEN s.listed_no NOT IN (SELECT sz_loan_account_no FROM loans) THEN 'UNKNOWN'
            WHEN l.entity IS NULL THEN 'OTHER_BOOK'
            WHEN NOT EXISTS (SELECT 1 FROM applications a
                             WHERE a.entity = 'CGHFL' AND a.sz_application_no = l.sz_application_no) THEN 'NO_APPLICATION'
            WHEN l.loan_status = 'APPROVED' AND upper(l.c_final_disb_yn) = 'Y'
                 AND (regexp_matches(upper(l.sz_product_desc), 'LAP|HOME EQUITY')
                      OR regexp_matches(upper(l.sz_portfolio_desc), 'HE|HOME EQUITY|HOUSING LOAN EQUITY')) THEN 'OK'
            ELSE 'NOT_ELIGIBLE' END AS status,
       l.principal_outstanding
FROM listed s LEFT JOIN loans l ON l.entity = 'CGHFL' AND l.sz_loan_account_no = s.listed_no
"""
