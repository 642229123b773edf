"""Declared schemas of the loan-book extracts.

Every extract is read with one of these schemas, never an inferred one, so a
renamed or retyped warehouse column fails loudly instead of silently becoming
NULL. Money is decimal(18,2), ratios double, counts int, dates date; numbers
that the warehouse keeps as text stay text and are parsed by the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
M = T.DecimalType(18, 2)
D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()
DT = T.DateType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The twelve extracts every job may read.
BOOK_SCHEMAS: dict[str, T.StructType] = {
    "loans": _schema(
        ("sz_loan_account_no", S),
        ("entity", S),
        ("sz_application_no", S),
        ("sz_customer_no", S),
        ("source_system", S),
        ("loan_status", S),
        ("sz_product_code", S),
        ("sz_product_desc", S),
        ("sz_portfolio_code", S),
        ("sz_portfolio_desc", S),
        ("sz_risk_grade", S),
        ("sz_repayment_mode", S),
        ("c_final_disb_yn", S),
        ("npa_flag", S),
        ("c_cov_morat", S),
        ("c_cov_restructure", S),
        ("c_restructure_yn", S),
        ("c_staff_loan_yn", S),
        ("pmay_clss", S),
        ("sz_funder_status", S),
        ("sz_funder_name", S),
        ("sz_funder_agree_no", S),
        ("nhb", S),
        ("sz_nabard_name", S),
        ("refinance_scheme", S),
        ("direct_assignment", S),
        ("installment_amount", S),
        ("f_sanctioned_amt", M),
        ("insurance_amount", M),
        ("principal_outstanding", M),
        ("overdue_principal", M),
        ("interest_overdue", M),
        ("loan_amount_with_insurance", M),
        ("cumulative_amount_disbursed", M),
        ("f_curr_interestrate", D),
        ("f_ltv_per", D),
        ("i_tenor", I),
        ("i_cur_dpd", I),
        ("balance_tenure", I),
        ("current_total_tenure", I),
        ("sanction_date", DT),
        ("installment_start_date", DT),
        ("first_disbursement_date", DT),
        ("latest_disbursement_date", DT),
        ("maturity_date", DT),
    ),
    "applications": _schema(
        ("sz_application_no", S),
        ("entity", S),
        ("sz_lan_no", S),
        ("portfolio_code", S),
        ("portfolio_description", S),
        ("case_status", S),
        ("sz_servicing_branch_code", S),
        ("branch", S),
        ("region", S),
        ("sz_risk_grade", S),
        ("foir_wo_insurance", S),
        ("total_eligible_income", S),
        ("cibil_score", S),
        ("ltv_wo_insurance", D),
        ("sanction_amount", M),
        ("sanction_date", DT),
        ("sz_exist_apln_no", S),
    ),
    "applicants": _schema(
        ("sz_application_no", S),
        ("entity", S),
        ("i_applicant_id", S),
        ("sz_loan_account_no", S),
        ("sz_customer_no", S),
        ("sz_ucic", S),
        ("sz_appl_type_code", S),
        ("sz_appl_category_code", S),
        ("person_name", S),
        ("sz_first_name", S),
        ("sz_last_name", S),
        ("sz_org_name", S),
        ("sz_org_constitution", S),
        ("c_gender", S),
        ("sz_relation_to_main_applicant", S),
        ("sz_resi_status", S),
        ("sz_id2", S),
        ("sz_panno", S),
        ("sz_uid_no", S),
        ("sz_voter_id", S),
        ("udyam_aadhar_number", S),
        ("sz_cibil_score", S),
        ("income_program", S),
        ("sz_salary_typ", S),
        ("c_incm_consid", S),
        ("sz_primary_occupation", S),
        ("final_income", M),
        ("dt_birth_date", DT),
        ("sz_exist_apln_no", S),
    ),
    "contacts": _schema(
        ("sz_application_no", S),
        ("entity", S),
        ("i_applicant_id", S),
        ("sz_mobile1", S),
        ("sz_mobile2", S),
        ("sz_mobile_no", S),
        ("sz_email_id1", S),
        ("sz_email", S),
        ("current_sz_address_1", S),
        ("current_sz_address_2", S),
        ("current_sz_address_3", S),
        ("current_sz_postal_code", S),
        ("current_city", S),
        ("current_state", S),
        ("factory_i_mobileno", L),
        ("current_i_mobileno", L),
    ),
    "assets": _schema(
        ("sz_application_no", S),
        ("entity", S),
        ("i_asset_srno", I),
        ("property_type", S),
        ("property_subtype", S),
        ("sz_subtype", S),
        ("property_occupation", S),
        ("sz_cersai_sec_int_id", S),
        ("is_pni", S),
        ("is_under_construction", S),
        ("sz_address_1", S),
        ("city", S),
        ("state", S),
        ("sz_postal_code", S),
        ("i_asset_age", I),
        ("a_i_tot_valuation", M),
        ("dt_valdate", DT),
        ("dt_cersai", DT),
    ),
    "status_monthly": _schema(
        ("sz_loan_account_no", S),
        ("entity", S),
        ("sz_customer_no", S),
        ("dt_businessdate", DT),
        ("loan_status", S),
        ("npa_flag", S),
        ("i_dpd", I),
        ("balance_tenure", I),
        ("i_no_of_paid_emi", I),
        ("f_overdue_principal", M),
        ("f_overdue_interest", M),
        ("f_future_principal", M),
        ("total_principal_outstanding", M),
    ),
    "presentations": _schema(
        ("sz_loan_account_no", S),
        ("entity", S),
        ("dt_installmentdue", DT),
        ("i_installment_no", I),
        ("bounce_status_same_day", S),
        ("bounce_status_3_day", S),
        ("bounce_status_5_day", S),
        ("bounce_status_same_month", S),
        ("tech_bounce_ind", I),
        ("not_presented_ind", S),
        ("manual_hold_ind", S),
    ),
    "installments": _schema(
        ("sz_loan_account_no", S),
        ("entity", S),
        ("i_installment_no", I),
        ("dt_installmentdue", DT),
        ("principal_amt", M),
        ("interest_amt", M),
        ("f_closing_bal", M),
    ),
    "disbursements": _schema(
        ("sz_loan_account_no", S),
        ("entity", S),
        ("sz_application_no", S),
        ("i_tranch_srno", I),
        ("dt_disb_date", DT),
        ("f_tranche_amt", M),
        ("net_disb_amt", M),
        ("pre_emi_amt", M),
        ("constitution", S),
        ("sz_rm_name", S),
        ("c_final_disb_yn", S),
        ("loan_purpose", S),
    ),
    "loan_documents": _schema(
        ("loan_acc_no", S),
        ("entity", S),
        ("sz_application_no", S),
        ("otc_pdd", S),
        ("critical", S),
        ("doc_receivd_flag", S),
        ("document_name", S),
        ("document_desc", S),
        ("is_deleted", B),
    ),
    "restructures": _schema(
        ("loan_number", S),
        ("universe_mapping_rest_saha", S),
    ),
    "serviceable_pins": _schema(
        ("pincode", S),
    ),
}

# Extracts some tapes can use when the warehouse provides them. A job given a
# book without them treats them as empty, so their columns come out NULL.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "bank_accounts": _schema(
        ("entity", S),
        ("sz_application_no", S),
        ("i_applicant_id", S),
        ("i_srno", I),
        ("sz_bank_name", S),
        ("sz_branch_name", S),
        ("sz_ifsc", S),
        ("sz_account_no", S),
        ("c_use_for_repayment_yn", S),
    ),
    "udyam": _schema(
        ("udyamregistrationno", S),
        ("enterprisetype_1", S),
    ),
    "provisions": _schema(
        ("entity", S),
        ("sz_loan_account_no", S),
        ("dt_provision", DT),
        ("i_dpd", I),
    ),
}

# Key columns of each extract, used by the load report and the audits.
TABLE_KEYS: dict[str, list[str]] = {
    "loans": ["entity", "sz_loan_account_no"],
    "applications": ["entity", "sz_application_no"],
    "applicants": ["entity", "sz_application_no", "i_applicant_id"],
    "contacts": ["entity", "sz_application_no", "i_applicant_id"],
    "assets": ["entity", "sz_application_no", "i_asset_srno"],
    "status_monthly": ["entity", "sz_loan_account_no", "dt_businessdate"],
    "presentations": ["entity", "sz_loan_account_no", "dt_installmentdue"],
    "installments": ["entity", "sz_loan_account_no", "i_installment_no"],
    "disbursements": ["entity", "sz_loan_account_no", "i_tranch_srno"],
    "loan_documents": ["entity", "loan_acc_no", "document_name"],
    "restructures": ["loan_number"],
    "serviceable_pins": ["pincode"],
}

ENTITIES = ("CGHFL", "CGCL")
HOME_EQUITY_ENTITY = "CGHFL"
SMALL_BUSINESS_ENTITY = "CGCL"
