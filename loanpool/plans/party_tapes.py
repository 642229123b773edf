"""Party tapes for the second buyer: applicants, co-applicants and co-applicant KYC.

The applicant and co-applicant tapes start from a scored pool: the loans of
both books scored with the home-equity flag-report features and flags (the
home-equity book as pool ``HFLA``, the small-business book as ``MSME``), kept
at a score tier. Party, loan and snapshot values read from the book override
the pool's own where present; missing history strings read ``NO_DATA`` and
missing counts 0. Every lookup is keyed by entity as well, so the same loan
number in both books never crosses. Outputs are split by pool when written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.functions.dates import ReportingDates
from loanpool.functions.fields import lit_date
from loanpool.operators.collateral import top_asset
from loanpool.operators.customer import join_active_loans
from loanpool.operators.history import bounce_history_strings, party_tape_status_summary, schedule_summary
from loanpool.operators.parties import bank_lookup, number_coapplicants
from loanpool.operators.universe import (applicants_by_role, he_universe_filter, msme_universe_filter,
                                         select_pool)
from loanpool.plans.flag_reports import he_flagged
from loanpool.plans.layouts import blank, const, derive, render, take
from loanpool.plans.uploads import listed
from loanpool.sources.book import Book
from loanpool.sources.schemas import HOME_EQUITY_ENTITY, SMALL_BUSINESS_ENTITY

APP_KEY = ["entity", "sz_application_no"]
LOAN_KEY = ["entity", "sz_loan_account_no"]
PARTY_KEY = ["entity", "sz_application_no", "i_applicant_id"]

# Pool code of each book on the party tapes.
POOLS = (("HFLA", HOME_EQUITY_ENTITY), ("MSME", SMALL_BUSINESS_ENTITY))

def pools_universe() -> Column:
    """Loans of either pool: home-equity universe loans of the home-equity book and
    small-business universe loans of the small-business book."""
    return (((F.col("entity") == HOME_EQUITY_ENTITY) & he_universe_filter())
            | ((F.col("entity") == SMALL_BUSINESS_ENTITY) & msme_universe_filter()))


def pool_code() -> Column:
    out = None
    for pool, entity in POOLS:
        out = F.when(F.col("entity") == entity, F.lit(pool)) if out is None else out.when(
            F.col("entity") == entity, F.lit(pool))
    return out


def scored_pool(book: Book, dates: ReportingDates) -> DataFrame:
    """Both pools' loans scored in one pass with the flag-report features and overall flags.

    The pool is keyed by loan: a loan whose application has several borrower
    or contact rows is represented by the row of its lowest borrower id (then
    contact), so the tapes join each selected loan to its parties once.
    """
    flagged = he_flagged(book, dates, pools_universe())
    row = F.struct(
        F.col("sz_application_no"), F.col("sz_customer_no"), F.col("customer_name"), F.col("pan"),
        F.col("c_gender"), F.col("phone_number"), F.col("email"), F.col("pin_code"), F.col("city"), F.col("state"),
        F.col("loan_status"), F.col("installment_amount").alias("emi_amount"), F.col("foir"),
        F.col("sz_repayment_mode"), F.col("property_type"), F.col("sz_cersai_sec_int_id"),
        F.col("f_sanctioned_amt").alias("sanctioned_amount"),
        F.col("loan_amount_with_insurance").alias("loan_amount_w_insurance"),
        F.col("principal_outstanding").alias("pos_current"),
        F.col("f_curr_interestrate").alias("current_interest_rate"), F.col("ltv"), F.col("calculated_ltv"),
        F.col("i_tenor").alias("tenure_at_sanction"), F.col("current_total_tenure"), F.col("balance_tenure"),
        F.col("emis_paid"), F.col("cibil_score"), F.col("i_cur_dpd").alias("current_dpd"), F.col("dpd_last_month"),
        F.col("bounce_count_l6m"), F.col("bounce_count_l12m"), F.col("max_dpd_ever"), F.col("age_current"),
        F.col("age_at_maturity"),
        F.col("overall_eligibility_at_700").alias("bajaj_overall_eligibility_at_700"),
        F.col("overall_eligibility_at_675").alias("bajaj_overall_eligibility_at_675"), F.col("dt_birth_date"),
        F.col("first_disbursement_date").alias("first_disb_date"),
        F.col("latest_disbursement_date").alias("latest_disb_date"), F.col("sanction_date"),
        F.col("final_maturity_date"), F.col("dt_cersai").alias("cersai_registration_date"))
    first = F.struct(F.col("i_applicant_id").isNull(), F.col("i_applicant_id"), F.col("phone_number"),
                     F.col("email"), F.col("pin_code"), F.col("city"), F.col("state"))
    per_loan = flagged.groupBy("entity", "sz_loan_account_no").agg(F.min_by(row, first).alias("_r"))
    return per_loan.select(pool_code().alias("pool_type"), "entity", "sz_loan_account_no", "_r.*")


def target_loans(book: Book, dates: ReportingDates, mode: str = "675") -> DataFrame:
    """Both pools' scored loans at the chosen tier ('675', '700' or 'all')."""
    return select_pool(scored_pool(book, dates), mode)


def pool_keys(book: Book) -> tuple[DataFrame, DataFrame]:
    """Loan and application keys of both pools, from the loan table alone.

    Child tables are cut down to these keys before they are summarised; the
    score tier is applied later, so this never recomputes the scoring.
    """
    loans = book.loans.filter(pools_universe())
    return loans.select(*LOAN_KEY), loans.select(*APP_KEY).distinct()


def _contact_frame(book: Book) -> DataFrame:
    return book.contacts.select(
        *PARTY_KEY,
        fields.best_phone(None, "sz_mobile1", "sz_mobile2", "sz_mobile_no", "current_i_mobileno")
        .alias("mobile_number"),
        fields.best_email("sz_email_id1", "sz_email").alias("party_email"),
        fields.format_address("current_sz_address_1", "current_sz_address_2", "current_sz_address_3")
        .alias("complete_address"),
        F.col("current_sz_postal_code").alias("pin"), F.col("current_city").alias("party_city"),
        F.col("current_state").alias("party_state"))


def _party_pan() -> Column:
    return F.coalesce(F.nullif(F.trim(F.col("sz_id2")), F.lit("")), F.nullif(F.trim(F.col("sz_panno")), F.lit("")))


def applicant_layout(institution: str | None) -> list:
    inst = (const("NAME OF INSTITUTION", "name_of_institution", institution) if institution else
            take("NAME OF INSTITUTION", "name_of_institution", "entity"))
    return [
        take("POOL_TYPE", "pool_type"),
        take("ACCOUNT_NUMBER", "account_number", "sz_loan_account_no"),
        derive("CUSTOMER_ID", "customer_id", lambda: F.coalesce("b_customer_no", "sz_customer_no"),
               ["b_customer_no", "sz_customer_no"]),
        derive("NAME OF CUSTOMER", "name_of_customer", lambda: F.coalesce("b_name", "customer_name"),
               ["b_name", "customer_name"]),
        inst,
        derive("PAN", "pan", lambda: F.coalesce("b_pan", "pan"), ["b_pan", "pan"]),
        derive("DOB", "dob", lambda: F.coalesce("b_dob", "dt_birth_date"), ["b_dob", "dt_birth_date"], "date"),
        derive("DOI", "doi", lambda: F.coalesce("b_dob", "dt_birth_date"), ["b_dob", "dt_birth_date"], "date"),
        derive("MOBILE_NUMBER", "mobile_number", lambda: F.coalesce("mobile_number", "phone_number"),
               ["mobile_number", "phone_number"]),
        derive("GENDER", "gender", lambda: F.coalesce("b_gender", "c_gender"), ["b_gender", "c_gender"]),
        take("COMPLETE_ADDRESS", "complete_address"),
        derive("PIN", "pin", lambda: F.coalesce("pin", "pin_code"), ["pin", "pin_code"]),
        derive("CITY", "city", lambda: F.coalesce("party_city", "city"), ["party_city", "city"]),
        derive("STATE", "state", lambda: F.coalesce("party_state", "state"), ["party_state", "state"]),
        derive("EMAIL", "email", lambda: F.coalesce("party_email", "email"), ["party_email", "email"]),
        take("EMPLOYMENT_TYPE", "employment_type"),
        derive("NUMBER_OF_ACTIVE_LOANS", "number_of_active_loans",
               lambda: F.coalesce(F.col("number_of_active_loans"), F.lit(1)).cast("long"),
               ["number_of_active_loans"], "bigint"),
        take("DISBURSED_DATE", "disbursed_date", "first_disb_date", "date"),
        derive("SANCTION_AMOUNT", "sanction_amount", lambda: F.coalesce("loan_sanction_amount", "sanctioned_amount"),
               ["loan_sanction_amount", "sanctioned_amount"], "decimal(18,2)"),
        take("DISBURSED_AMOUNT", "disbursed_amount", "cumulative_amount_disbursed", "decimal(18,2)"),
        take("DISBURSED_ROI", "disbursed_roi", "current_interest_rate", "double"),
        take("DISBURSED_TENURE", "disbursed_tenure", "tenure_at_sanction", "int"),
        derive("PRINCIPAL_OUTSTANDING_AMOUNT", "principal_outstanding_amount",
               lambda: F.coalesce("pos_lsm", "pos_current"), ["pos_lsm", "pos_current"], "decimal(18,2)"),
        derive("FIRST_EMI_DUE_DATE", "first_emi_due_date", lambda: F.coalesce("first_due_date", "first_disb_date"),
               ["first_due_date", "first_disb_date"], "date"),
        take("PRESENTATION_DAY", "presentation_day", "i_cycleday", "int"),
        take("NATURAL_CLOSURE_DATE", "natural_closure_date", "final_maturity_date", "date"),
        take("EMI_AMOUNT", "emi_amount"),
        derive("PAID_EMI", "paid_emi",
               lambda: F.coalesce(F.col("paid_emi_lsm"), F.col("emis_paid").cast("decimal(18,2)")),
               ["paid_emi_lsm", "emis_paid"], "decimal(18,2)"),
        take("TOTAL_TENURE", "total_tenure", "current_total_tenure", "int"),
        derive("BALANCE_TENURE", "balance_tenure", lambda: F.coalesce("balance_tenure_lsm", "balance_tenure"),
               ["balance_tenure_lsm", "balance_tenure"], "int"),
        derive("LOAN_AGREEMENT_SIGN_DATE", "loan_agreement_sign_date",
               lambda: F.coalesce("loan_sanction_date", "sanction_date"), ["loan_sanction_date", "sanction_date"],
               "date"),
        take("FOIR", "foir"),
        derive("VALIDATED_INCOME", "validated_income",
               lambda: F.when(F.coalesce(F.col("c_incm_consid"), F.lit("N")) == "Y",
                              F.coalesce(F.col("final_income"), F.lit(0)).cast("decimal(18,2)") * 12)
               .otherwise(F.lit(0).cast("decimal(20,2)")),
               ["c_incm_consid", "final_income"], "decimal(20,2)"),
        const("BUREAU_SCORE_PROVIDER", "bureau_score_provider", "CIBIL"),
        take("BUREAU_SCORE_DISBURSAL", "bureau_score_disbursal", "cibil_score", "int"),
        take("BUREAU_SCORE_UPDATED", "bureau_score_updated", "cibil_score", "int"),
        blank("BUREAU_SCORE_UPDATED_DATE", "bureau_score_updated_date"),
        derive("CURRENT_DPD", "current_dpd", lambda: F.coalesce("dpd_lsm", "current_dpd"), ["dpd_lsm", "current_dpd"],
               "int"),
        derive("DPD_AS_ON_CUT_OFF_DATE", "dpd_as_on_cut_off_date", lambda: F.coalesce("dpd_lsm", "current_dpd"),
               ["dpd_lsm", "current_dpd"], "int"),
        derive("BOUNCE_STRING", "bounce_string", lambda: F.coalesce(F.col("bounce_string"), F.lit("NO_DATA")),
               ["bounce_string"]),
        derive("DPD_STRING", "dpd_string", lambda: F.coalesce(F.col("dpd_string"), F.lit("NO_DATA")),
               ["dpd_string"]),
        derive("NO_OF_BOUNCES_IN_L6M", "no_of_bounces_in_l6m",
               lambda: F.coalesce(F.col("bounce_count_l6m"), F.lit(0)), ["bounce_count_l6m"], "bigint"),
        derive("NO_OF_BOUNCES_IN_L12M", "no_of_bounces_in_l12m",
               lambda: F.coalesce(F.col("bounce_count_l12m"), F.lit(0)), ["bounce_count_l12m"], "bigint"),
        derive("NO_OF_TIMES_30P_IN_L6M", "no_of_times_30p_in_l6m",
               lambda: F.coalesce(F.col("times_30_plus_l6m"), F.lit(0)), ["times_30_plus_l6m"], "bigint"),
        derive("NO_OF_TIMES_30P_IN_L12M", "no_of_times_30p_in_l12m",
               lambda: F.coalesce(F.col("times_30_plus_l12m"), F.lit(0)), ["times_30_plus_l12m"], "bigint"),
        derive("MAX_DPD_EVER", "max_dpd_ever", lambda: F.coalesce(F.col("max_dpd_ever"), F.lit(0)),
               ["max_dpd_ever"], "int"),
        take("CUSTOMER_AGE_DISBURSAL", "customer_age_disbursal", "age_current", "int"),
        take("CUSTOMER_AGE_MATURITY", "customer_age_maturity", "age_at_maturity", "int"),
        derive("LOAN_STATUS_AS_ON_CUTOFF", "loan_status_as_on_cutoff",
               lambda: F.coalesce("loan_status_lsm", "loan_status"), ["loan_status_lsm", "loan_status"]),
        derive("KYC_TYPE", "kyc_type",
               lambda: F.when(F.coalesce("b_pan", "pan").isNotNull(), F.lit("PAN")).otherwise(F.lit("OTHER")),
               ["b_pan", "pan"]),
        take("BANK_NAME", "bank_name", "sz_bank_name"),
        take("BRANCH_NAME", "branch_name", "sz_branch_name"),
        take("PAYMENT_MODE", "payment_mode", "sz_repayment_mode"),
        blank("INTERNAL_SCORE", "internal_score"),
        blank("ASSET_COST", "asset_cost"),
        take("LTV", "ltv", "calculated_ltv", "double"),
        take("ASSET_TYPE", "asset_type", "property_type"),
        take("PROPERTY_TYPE", "property_type"),
        take("COLLATERAL_DESCRIPTION", "collateral_description", "sz_description"),
        take("COLLATERAL_USE", "collateral_use", "top_occupation"),
        take("PROPERTY_OWNERSHIP", "property_ownership", "property_ownership_mode"),
        take("AGE_OF_PROPERTY", "age_of_property", "i_asset_age", "int"),
        take("CERSAI ID", "cersai_id", "sz_cersai_sec_int_id"),
        blank("PMAY_SUBSIDY_NUMBER", "pmay_subsidy_number"),
        take("CERSAI DATE", "cersai_date", "cersai_registration_date", "date"),
        take("AS_ON_DATE", "as_on_date", "_as_on_date", "date"),
    ]


def applicant_tape(book: Book, as_of: dt.date, mode: str = "675", institution: str | None = None) -> DataFrame:
    """One row per selected loan, borrower and contact row of the borrower, for both pools, in the 66-column layout.

    A loan without a borrower, or a borrower without a contact, has one row too.
    """
    dates = ReportingDates.for_run(as_of)
    targets = target_loans(book, dates, mode)
    keys, app_keys = pool_keys(book)

    def by_loan(df: DataFrame) -> DataFrame:
        return df.join(keys, LOAN_KEY, "left_semi")

    borrowers = applicants_by_role(book.applicants.join(app_keys, APP_KEY, "left_semi")).select(
        *PARTY_KEY, F.col("sz_customer_no").alias("b_customer_no"), fields.party_name().alias("b_name"),
        _party_pan().alias("b_pan"), F.col("dt_birth_date").alias("b_dob"), F.col("c_gender").alias("b_gender"),
        F.col("sz_primary_occupation").alias("employment_type"), "final_income", "c_incm_consid")
    borrowers = bank_lookup(borrowers, book.bank_accounts, strip_prefix=False, variant="tape").select(
        *PARTY_KEY, "b_customer_no", "b_name", "b_pan", "b_dob", "b_gender", "employment_type", "final_income",
        "c_incm_consid", "sz_bank_name", "sz_branch_name")
    loans = by_loan(book.loans).select(
        *LOAN_KEY, "cumulative_amount_disbursed", F.col("sanction_date").alias("loan_sanction_date"),
        F.col("f_sanctioned_amt").alias("loan_sanction_amount"))
    asset = top_asset(book.assets.join(app_keys, APP_KEY, "left_semi"),
                      ["property_occupation", "i_asset_age"], date_col="dt_valdate").select(
        *APP_KEY, F.col("property_occupation").alias("top_occupation"), "i_asset_age")
    customer = F.coalesce("b_customer_no", "sz_customer_no").alias("customer")
    holders = book.loans.filter(pools_universe()).select(*LOAN_KEY, "sz_application_no", "sz_customer_no").join(
        borrowers.select(*APP_KEY, "b_customer_no"), APP_KEY, "left").select(*LOAN_KEY, customer)
    status = party_tape_status_summary(by_loan(book.status_monthly), dates)
    bounce = bounce_history_strings(by_loan(book.presentations), dates).select(*LOAN_KEY, "bounce_string")
    first_due = schedule_summary(by_loan(book.installments), dates).select(*LOAN_KEY, "first_due_date")
    rows = (targets.join(borrowers, APP_KEY, "left")
            .join(_contact_frame(book).join(app_keys, APP_KEY, "left_semi"), PARTY_KEY, "left")
            .join(loans, LOAN_KEY, "left")
            .join(asset, APP_KEY, "left")
            .join(first_due, LOAN_KEY, "left")
            .join(status, LOAN_KEY, "left")
            .join(bounce, LOAN_KEY, "left")
            .withColumn("_as_on_date", lit_date(dates.cutoff)))
    rows = join_active_loans(rows.select("*", customer), book.loans, holders)
    return render(rows, applicant_layout(institution))


def coapplicant_layout(institution: str | None) -> list:
    inst = (const("NAME OF INSTITUTION", "name_of_institution", institution) if institution else
            take("NAME OF INSTITUTION", "name_of_institution", "entity"))
    return [
        take("POOL_TYPE", "pool_type"),
        take("ACCOUNT_NUMBER", "account_number", "sz_loan_account_no"),
        take("CUSTOMER_ID", "customer_id", "co_customer_no"),
        take("NAME OF CUSTOMER", "name_of_customer", "co_name"),
        inst,
        take("PAN", "pan", "co_pan"),
        take("DOB", "dob", "co_dob", "date"),
        take("MOBILE_NUMBER", "mobile_number"),
        take("GENDER", "gender", "co_gender"),
        take("COMPLETE_ADDRESS", "complete_address"),
        take("PIN", "pin"),
        take("CITY", "city", "party_city"),
        take("STATE", "state", "party_state"),
    ]


def coapplicant_tape(book: Book, as_of: dt.date, mode: str = "675", institution: str | None = None) -> DataFrame:
    """One row per co-borrower (and contact row) of each selected loan of both pools."""
    dates = ReportingDates.for_run(as_of)
    targets = target_loans(book, dates, mode).select("pool_type", *LOAN_KEY, "sz_application_no")
    _, app_keys = pool_keys(book)
    co = applicants_by_role(book.applicants.join(app_keys, APP_KEY, "left_semi"), "COBORROWER").select(
        *PARTY_KEY, F.col("sz_customer_no").alias("co_customer_no"), fields.party_name().alias("co_name"),
        _party_pan().alias("co_pan"), F.col("dt_birth_date").alias("co_dob"), F.col("c_gender").alias("co_gender"))
    rows = (targets.join(co, APP_KEY)
            .join(_contact_frame(book).join(app_keys, APP_KEY, "left_semi"), PARTY_KEY, "left"))
    return render(rows, coapplicant_layout(institution))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


COAPPLICANT_KYC_LAYOUT = [
    take("Co-Applicant #", "coapplicant_no", "coapplicant_label"),
    derive("Partner LAN", "partner_lan", lambda: _text(F.col("sz_loan_account_no")), ["sz_loan_account_no"]),
    derive("CUST ID", "cust_id", lambda: _text(F.col("sz_customer_no")), ["sz_customer_no"]),
    take("Customer First Name", "first_name"),
    take("Customer Middle Name", "middle_name"),
    take("Customer Last Name", "last_name"),
    derive("Salutation", "salutation", lambda: _text(F.col("sz_field2")), ["sz_field2"]),
    const("Short Name (Corporate Name)", "short_name", ""),
    derive("Mother Name", "mother_name", lambda: _text(F.col("sz_mother_maiden_name")), ["sz_mother_maiden_name"]),
    derive("Father Name", "father_name",
           lambda: F.trim(F.concat(_text(F.col("sz_fathers_full_name")), F.lit(" "),
                                   _text(F.col("father_last_name")))),
           ["sz_fathers_full_name", "father_last_name"]),
    derive("Date Of Birth", "date_of_birth", lambda: _text(F.date_format("dt_birth_date", "dd-MM-yyyy")),
           ["dt_birth_date"]),
    derive("Gender", "gender", lambda: _text(F.col("c_gender")), ["c_gender"]),
    const("Marital Status (M/U)", "marital_status", ""),
    derive("Customer Type (Partnership/Proprietorship/Company)", "customer_type",
           lambda: fields.constitution_label("sz_appl_category_code", "sz_org_constitution"),
           ["sz_appl_category_code", "sz_org_constitution"]),
    derive("Udhyam Aadhar Number", "udyam_aadhar_number", lambda: _text(F.col("udyam_aadhar_number")),
           ["udyam_aadhar_number"]),
    derive("CKYC Details", "ckyc_details", lambda: _text(F.col("sz_ckyc_id")), ["sz_ckyc_id"]),
    derive("ID Type (Gov ID)", "id_type",
           lambda: _text(fields.kyc_id_type(F.col("kyc_pan"), F.col("sz_uid_no"), F.col("sz_voter_id"),
                                            F.col("sz_id3"))),
           ["kyc_pan", "sz_uid_no", "sz_voter_id", "sz_id3"]),
    derive("PAN, AADHAR, VOTER ID & DL", "id_numbers",
           lambda: F.trim(fields.kyc_id_list(F.col("kyc_pan"), F.col("sz_uid_no"), F.col("sz_voter_id"),
                                             F.col("sz_id3"))),
           ["kyc_pan", "sz_uid_no", "sz_voter_id", "sz_id3"]),
    const("Address Type (Current/Permanent)", "address_type", "Current"),
    const("Building No", "building_no", ""),
    const("Flat No", "flat_no", ""),
    const("Street", "street", ""),
    derive("Address Line 1", "address_line_1", lambda: _text(F.col("current_sz_address_1")),
           ["current_sz_address_1"]),
    derive("Address Line 2", "address_line_2", lambda: _text(F.col("current_sz_address_2")),
           ["current_sz_address_2"]),
    derive("Pin Code", "pin_code", lambda: _text(F.col("current_sz_postal_code")), ["current_sz_postal_code"]),
    derive("Phone Number", "phone_number", lambda: _text(F.col("kyc_phone")), ["kyc_phone"]),
    derive("Customer EMail", "customer_email", lambda: _text(F.col("kyc_email")), ["kyc_email"]),
]


def coapplicant_kyc_tape(book: Book, ids: DataFrame) -> DataFrame:
    """Twenty-seven text columns per co-borrower of each listed home-equity loan, NULL as empty text."""
    loans = listed(book.loans, ids).select(*LOAN_KEY, "sz_application_no")
    app_keys = loans.select(*APP_KEY).distinct()
    co = applicants_by_role(book.applicants.join(app_keys, APP_KEY, "left_semi"), "COBORROWER") \
        .drop("sz_loan_account_no").withColumn("kyc_pan", fields.party_pan())
    first, middle, last = fields.split_name("person_name")
    co = co.withColumns({"first_name": first, "middle_name": middle, "last_name": last})
    contacts = book.contacts.join(app_keys, APP_KEY, "left_semi").select(
        *PARTY_KEY, "current_sz_address_1", "current_sz_address_2", "current_sz_postal_code",
        fields.best_phone(None, "sz_mobile1", "sz_mobile2", "sz_mobile_no", "current_i_mobileno",
                          current_exact=True).alias("kyc_phone"),
        fields.best_email("sz_email_id1", "sz_email").alias("kyc_email"))
    rows = number_coapplicants(loans.join(co, APP_KEY)).join(contacts, PARTY_KEY, "left")
    tape = render(rows, COAPPLICANT_KYC_LAYOUT)
    return tape.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in tape.columns])
