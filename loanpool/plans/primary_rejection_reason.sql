-- First failed reason of each home-equity universe loan (per borrower and contact row) under the
-- flag-report policy, computed from the raw extracts.
WITH uni AS (
  SELECT * FROM loans
  WHERE loan_status = 'APPROVED' AND upper(c_final_disb_yn) = 'Y'
    AND (upper(sz_product_desc) LIKE '%LAP%' OR upper(sz_product_desc) LIKE '%HOME EQUITY%'
         OR upper(sz_portfolio_desc) LIKE '%HE%' OR upper(sz_portfolio_desc) LIKE '%HOME EQUITY%'
         OR upper(sz_portfolio_desc) LIKE '%HOUSING LOAN EQUITY%')
),
bor AS (
  SELECT entity, sz_application_no, i_applicant_id, dt_birth_date, sz_primary_occupation,
    -- A score is a whole number of 300 or more; anything else is no score.
    coalesce(nullif(greatest(TRY_CAST(regexp_extract(sz_cibil_score, '^\s*[+]?([0-9]+)\s*$', 1) AS INTEGER), 299), 299), -1) AS score
  FROM applicants WHERE sz_appl_type_code = 'BORROWER'
),
ranked_asset AS (
  SELECT entity, sz_application_no, property_occupation,
    row_number() OVER (PARTITION BY entity, sz_application_no
      ORDER BY (a_i_tot_valuation IS NULL) DESC, coalesce(a_i_tot_valuation, 0) DESC,
               coalesce(dt_valdate, DATE '0001-01-01') DESC, coalesce(i_asset_srno, 2147483647) ASC,
               property_type DESC NULLS LAST, property_subtype DESC NULLS LAST,
               property_occupation DESC NULLS LAST, sz_cersai_sec_int_id DESC NULLS LAST,
               dt_cersai DESC NULLS LAST, sz_postal_code DESC NULLS LAST) AS rk
  FROM assets WHERE sz_application_no IS NOT NULL
),
asset_totals AS (
  SELECT entity, sz_application_no,
    sum(a_i_tot_valuation) AS total_value,
    sum(CASE WHEN lower(coalesce(property_type, '')) LIKE '%residential%' THEN a_i_tot_valuation ELSE 0 END) AS res_value,
    count(*) FILTER (WHERE lower(coalesce(property_type, '')) LIKE '%plot%'
                        OR lower(coalesce(property_type, '')) LIKE '%land%') AS plot_count,
    count(*) FILTER (WHERE lower(coalesce(property_type, '')) LIKE '%industrial%'
                        OR lower(coalesce(property_type, '')) LIKE '%shed%') AS shed_count
  FROM assets WHERE sz_application_no IS NOT NULL
  GROUP BY entity, sz_application_no
),
hist AS (
  SELECT entity, sz_loan_account_no,
    max(f_overdue_principal) FILTER (WHERE dt_businessdate = {cutoff}) AS op_lm,
    max(f_overdue_interest) FILTER (WHERE dt_businessdate = {cutoff}) AS oi_lm,
    max(i_dpd) FILTER (WHERE dt_businessdate BETWEEN {start_18m} AND {cutoff}) AS max_18m,
    max(CASE WHEN dt_businessdate BETWEEN {start_6m} AND {cutoff} AND i_dpd >= 30 THEN 1 ELSE 0 END) AS e30,
    max(CASE WHEN npa_flag = 'Y' THEN 1 ELSE 0 END) AS npa,
    max(CASE WHEN dt_businessdate <= {cutoff} AND (npa_flag IN ('SMA', 'DBT', 'SUB', 'LSS') OR i_dpd >= 90)
             THEN 1 ELSE 0 END) AS bucket
  FROM status_monthly GROUP BY entity, sz_loan_account_no
),
sched AS (
  SELECT entity, sz_loan_account_no, max(dt_installmentdue) AS last_due
  FROM installments GROUP BY entity, sz_loan_account_no
),
rest AS (
  SELECT DISTINCT loan_number FROM restructures WHERE universe_mapping_rest_saha = 'Restructuring'
),
feat AS (
  SELECT u.entity, u.sz_loan_account_no, u.sz_application_no, b.i_applicant_id, b.score,
    u.loan_amount_with_insurance AS amount, u.i_tenor, u.c_cov_morat, u.sz_funder_status, u.direct_assignment,
    b.sz_primary_occupation AS occupation,
    CAST(floor(date_diff('day', b.dt_birth_date, {cutoff}) / 365.25) AS INTEGER) AS age_current,
    CAST(floor(date_diff('day', b.dt_birth_date, coalesce(u.maturity_date, s.last_due)) / 365.25) AS INTEGER) AS age_mat,
    CASE WHEN t.total_value > 0 THEN CAST(u.principal_outstanding AS DOUBLE) * 100.0 / CAST(t.total_value AS DOUBLE) END AS ltv,
    CASE WHEN t.total_value > 0 THEN CAST(coalesce(t.res_value, 0) AS DOUBLE) * 100.0 / CAST(t.total_value AS DOUBLE) ELSE 0.0 END AS res_pct,
    t.plot_count, t.shed_count, ra.property_occupation,
    CAST(ceil((year({cutoff}) * 12 + month({cutoff})) - (year(u.first_disbursement_date) * 12 + month(u.first_disbursement_date))
      + CASE WHEN day(u.first_disbursement_date) = day({cutoff})
               OR (u.first_disbursement_date = last_day(u.first_disbursement_date) AND {cutoff} = last_day({cutoff}))
             THEN 0 ELSE (day({cutoff}) - day(u.first_disbursement_date)) / 31.0 END) AS INTEGER) AS mob,
    coalesce(h.bucket, 0) AS bucket, coalesce(h.npa, 0) AS npa, coalesce(h.e30, 0) AS e30, h.max_18m, h.op_lm, h.oi_lm,
    CASE WHEN r.loan_number IS NOT NULL THEN 1 ELSE 0 END AS restructured
  FROM uni u
  LEFT JOIN bor b ON b.entity = u.entity AND b.sz_application_no = u.sz_application_no
  LEFT JOIN contacts c ON c.entity = b.entity AND c.sz_application_no = b.sz_application_no
                      AND c.i_applicant_id = b.i_applicant_id
  LEFT JOIN asset_totals t ON t.entity = u.entity AND t.sz_application_no = u.sz_application_no
  LEFT JOIN ranked_asset ra ON ra.entity = u.entity AND ra.sz_application_no = u.sz_application_no AND ra.rk = 1
  LEFT JOIN hist h ON h.entity = u.entity AND h.sz_loan_account_no = u.sz_loan_account_no
  LEFT JOIN sched s ON s.entity = u.entity AND s.sz_loan_account_no = u.sz_loan_account_no
  LEFT JOIN rest r ON r.loan_number = u.sz_loan_account_no
),
tested AS (
  -- A borrower with a good score, or who lives in the property, may owe up to 75% of its value.
  SELECT *, CASE WHEN coalesce(score > 750, false) OR coalesce(contains(upper(property_occupation), 'SELF'), false)
                 THEN 75 ELSE 70 END AS ltv_cap
  FROM feat
)
SELECT entity, sz_loan_account_no, sz_application_no, i_applicant_id,
  coalesce(list_filter([
    {'reason': 'CIBIL < 675', 'applies': score BETWEEN 300 AND 674},
    {'reason': 'CIBIL 675-699', 'applies': score BETWEEN 675 AND 699},
    {'reason': 'Ticket < 3L', 'applies': amount < 300000},
    {'reason': 'Age < 21', 'applies': age_current < 21},
    {'reason': 'Age at Maturity > 75', 'applies': age_mat > 75},
    {'reason': 'LTV >= ' || ltv_cap || '%', 'applies': ltv >= ltv_cap},
    {'reason': 'LTV Not Available', 'applies': ltv IS NULL},
    {'reason': 'Seasoning < 6 months', 'applies': mob < 6},
    {'reason': 'Ever in Bucket (SMA/DBT/SUB/LSS/90+)', 'applies': bucket > 0},
    {'reason': 'Restructured', 'applies': restructured > 0},
    {'reason': 'Moratorium', 'applies': c_cov_morat = 'Y'},
    {'reason': 'Ever NPA', 'applies': npa > 0},
    {'reason': 'DPD >= 30 in last 6M', 'applies': e30 > 0},
    {'reason': 'DPD >= 30 in last 18M', 'applies': max_18m > 29},
    {'reason': 'Overdue Principal > 1000', 'applies': op_lm > 1000},
    {'reason': 'Overdue Interest > 1000', 'applies': oi_lm > 1000},
    {'reason': 'Plot/Land Property', 'applies': plot_count > 0},
    {'reason': 'Industrial/Shed Property', 'applies': shed_count > 0},
    {'reason': 'Residential < 80%', 'applies': res_pct < 80},
    {'reason': 'Excluded Profile', 'applies': regexp_matches(upper(occupation), 'LAWYER|POLICE|BUILDER')},
    {'reason': 'Already Assigned/Funded', 'applies': coalesce(sz_funder_status, direct_assignment) IS NOT NULL},
    {'reason': 'Tenure > 240M', 'applies': i_tenor > 240}
  ], lambda x: x.applies)[1].reason, 'Eligible') AS rejection_reason
FROM tested
