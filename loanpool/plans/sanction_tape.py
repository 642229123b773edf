"""The buyer's 132-column sanction tape, for a sale list or for the whole home-equity book.

Per loan of the home-equity book that has an application: the parties of its
application pivoted into nine slots, the lowest-id borrower's address, the
top-valued asset, the latest status snapshot, DPD and bounce strings,
advance and next-due figures, document status and flags. Every part is one
grouped pass over its table restricted to the listed loans (or applications)
before it is grouped, joined on (entity, key). The serial number is taken over
the loan keys alone and joined back, so the wide tape is computed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.functions.dates import ReportingDates
from loanpool.operators.collateral import top_asset
from loanpool.operators.history import (advance_summary, bounce_history_strings, first_tranche, next_due_date,
                                        tape_status_summary)
from loanpool.operators.membership import pdd_status
from loanpool.operators.parties import applicant_pivot, borrower_address
from loanpool.operators.serial import serial_number
from loanpool.operators.universe import he_universe_filter
from loanpool.plans.layouts import blank, const, derive, render, take
from loanpool.plans.uploads import listed
from loanpool.sources.book import Book
from loanpool.sources.schemas import HOME_EQUITY_ENTITY

APP_KEY = ["entity", "sz_application_no"]
LOAN_KEY = ["entity", "sz_loan_account_no"]

TOP_ASSET_FIELDS = ["i_asset_srno", "property_type", "is_under_construction", "sz_subtype", "sz_address_1", "city",
                    "state", "sz_postal_code", "sz_cersai_sec_int_id", "dt_cersai"]

SUBSIDY_HEADER_LISTED = ("PMAY subsidy status \\n(Claimed & received/ Claimed & not received / Not claimed/"
                         "Claimed but rejected)")
SUBSIDY_HEADER_BULK = "PMAY subsidy status \\n(Claimed & received/ Claimed but not received)"


def _slot_fields(slot: int) -> list:
    n = slot - 2
    suffix = "" if n == 0 else f".{n}"
    pan_header = "PAN Number" if n == 0 else f"PAN Number.{n}"
    return [
        take(f"Customer Name (Applicant  {slot})", f"a{slot}_name"),
        take(f"Customer Type (Applicant {slot})", f"a{slot}_cust_type"),
        take(f"Customer Sub-type (Applicant {slot})", f"a{slot}_subtype"),
        take(f"DOB/DOI (Applicant {slot})", f"a{slot}_dob", dtype="date"),
        take(pan_header, f"a{slot}_pan"),
        take(f"Relation with Primary Applicant{suffix}", f"a{slot}_relation"),
    ]


def _asset_ltv() -> Column:
    value = F.col("collateral_value")
    return F.when(F.coalesce(value, F.lit(0)) > 0,
                  F.round(F.col("principal_outstanding").cast("double") / value.cast("double") * 100.0, 2))


def tape_layout(bulk: bool = False) -> list:
    """The 132 columns in template order (the bulk tape words the subsidy header differently)."""
    slots = [f for slot in range(2, 10) for f in _slot_fields(slot)]
    return [
        take("Sl. No.", "sl_no", dtype="bigint"),
        take("Loan No.", "sz_loan_account_no"),
        take("Unique Cutomer ID No. ", "sz_customer_no"),
        take("Branch Name/State", "branch"),
        take("State", "region"),
        take("Customer Name (Primary Applicant)", "a1_name"),
        take("Gender for Primary Applicant", "a1_gender"),
        take("Customer Type (Primary Applicant)", "a1_cust_type"),
        take("is primary applicant a financial applicant", "a1_is_financial"),
        take("Customer Sub-type (Primary Applicant)", "a1_subtype"),
        take("In case of self employed (SENP/ SEP)", "a1_senp_sep"),
        take("Occupation/Industry", "a1_occupation"),
        take("Constitution", "constitution"),
        take("DOB/DOI \\n(Primary Applicant)", "a1_dob", dtype="date"),
        take("Customer Address", "customer_address"),
        take("City", "current_city"),
        take("State.1", "current_state"),
        take("Zip code", "current_sz_postal_code"),
        take("Pan Number", "a1_pan"),
        *slots,
        derive("Risk Categorization", "risk_categorization",
               lambda: F.coalesce(F.col("loan_risk_grade"), F.col("app_risk_grade")),
               ["loan_risk_grade", "app_risk_grade"]),
        take("End use as per end use letter /Sanction letter", "end_use", "end_use_loan_description"),
        take("Income Assesment method - Income /Surrogate/Assessed", "income_assessment_method", "a1_subtype"),
        take("Sanctioned date", "sanctioned_date", "app_sanction_date", "date"),
        take("Agreement date/First Disbursement Date", "first_disbursement_date", dtype="date"),
        take("Last Disbursement Date", "latest_disbursement_date", dtype="date"),
        derive("fully disbursed Yes/No", "fully_disbursed", lambda: fields.yes_no("c_final_disb_yn"),
               ["c_final_disb_yn"]),
        take("First instalment date", "installment_start_date", dtype="date"),
        derive("Sanctioned Amount - as of now Sanction+Ins Provided", "sanctioned_amount",
               lambda: F.coalesce(F.col("app_sanction_amount"), F.col("f_sanctioned_amt")),
               ["app_sanction_amount", "f_sanctioned_amt"], "decimal(18,2)"),
        take("disbursed amount", "disbursed_amount", "cumulative_amount_disbursed", "decimal(18,2)"),
        take("Sanctioned Tenure (Months)", "sanctioned_tenure", "i_tenor", "int"),
        take("Balance Tenure (Months)", "balance_tenure", dtype="int"),
        take("Rate Type", "rate_type", "c_interest_rate_type"),
        take("Current ROI", "current_roi", "f_curr_interestrate", "double"),
        take("Principal O/s", "principal_outstanding", dtype="decimal(18,2)"),
        derive("Overdue Amt - Principal", "overdue_principal_amt",
               lambda: F.coalesce(F.col("overdue_principal"), F.col("snapshot_overdue_principal")),
               ["overdue_principal", "snapshot_overdue_principal"], "decimal(18,2)"),
        take("Overdue Installments", "overdue_installments", "i_no_of_overdue_emi", "int"),
        derive("Advance Amt (if any)", "advance_amt",
               lambda: F.coalesce(F.col("total_advance_amt"), F.col("f_adv_amt")),
               ["total_advance_amt", "f_adv_amt"], "decimal(18,2)"),
        take("Advance Installments (if any)", "advance_installments", "no_advance_installments", "bigint"),
        const("EMI Frequency", "emi_frequency", "Monthly"),
        take("EMI due date", "emi_due_date", "next_due_date", "date"),
        derive("Current EMI ", "current_emi", lambda: fields.money_from_text("installment_amount"),
               ["installment_amount"], "decimal(18,2)"),
        take("asset id/ Property ID", "asset_id", "i_asset_srno", "int"),
        derive("Current LTV at asset level", "current_ltv_asset", _asset_ltv,
               ["collateral_value", "principal_outstanding"], "double"),
        take("LTV (%) at collateral level at the time of original sanction ", "ltv_at_sanction", "f_ltv_per",
             "double"),
        take("Collateral Description", "collateral_desc", "sz_description"),
        take("Property type ", "property_type"),
        take("Collateral use", "collateral_use", "a_sz_prop_usage"),
        take("Under construction flag (Y/N)", "under_construction_flag"),
        take("Open Plot (Y/N)", "open_plot_flag"),
        take("Collateral  value", "collateral_value", dtype="decimal(18,2)"),
        take("Valuation amount", "valuation_amount", "collateral_value", "decimal(18,2)"),
        take("Address of the Property", "property_address"),
        take("Property City", "property_city"),
        take("Property State", "property_state"),
        take("Pincode of property location", "property_pincode"),
        take("Name of registed property owner", "property_owner_name"),
        take("Repayment mode", "sz_repayment_mode"),
        take("Originated cibil score( for all apllicants)", "originated_cibil_score", "app_cibil_score"),
        derive("Current CIBIL score( for all applicants)", "current_cibil_score",
               lambda: F.coalesce(F.col("a1_cibil"), F.col("app_cibil_score")), ["a1_cibil", "app_cibil_score"]),
        derive("PDD status complete (Y/N)", "pdd_complete", lambda: F.coalesce(F.col("pdd_complete"), F.lit("Y")),
               ["pdd_complete"]),
        derive("PDD status, if pending (Mention any critical docs)", "pdd_pending_docs",
               lambda: F.nullif(F.col("pending_docs"), F.lit("")), ["pending_docs"]),
        blank("Subvention Scheme if any", "subvention_scheme"),
        const("PMAY Flag (Y/N) - All are HE cases thus marked as No", "pmay_flag", "N"),
        blank(SUBSIDY_HEADER_BULK if bulk else SUBSIDY_HEADER_LISTED, "pmay_subsidy_status"),
        derive("Staff Loan (Yes/No)", "staff_loan", lambda: fields.yes_no("c_staff_loan_yn"), ["c_staff_loan_yn"]),
        blank("NRI Loan (Yes/No)", "nri_loan"),
        derive("Restructured Flag (including OTR 1/OTR 2)", "restructured_flag",
               lambda: fields.yes_no("c_restructure_yn"), ["c_restructure_yn"]),
        blank("ECLGS", "eclgs"),
        blank("Link loan Part of pool (Yes/ No)", "link_loan_in_pool"),
        blank("Link Loan/Top up loan Number if applicable", "link_loan_number"),
        derive("Loan became NPA since origination (Y/N)", "npa_since_origination",
               lambda: F.when(F.upper(F.coalesce(F.col("npa_flag"), F.lit("N"))) == "Y", F.lit("Y"))
               .otherwise(F.lit("N")), ["npa_flag"]),
        take("PSL/NPSL flag", "psl_flag", "c_psl"),
        take("DPD string - Last 12 months (At customer level)", "dpd_str_12m"),
        take("DPD string (Since Inception)", "dpd_str_inception", "sz_delinquency_str"),
        take("bounce dpd string for last 12 month (no of days uptil bounce is cleared)", "bounce_dpd_str_12m",
             "bounce_str_12m"),
        take("Gross Bounce String (Since Inception)", "bounce_str_all"),
        take("bounce string since last 12 month", "bounce_str_12m"),
        take("Max Ever DPD at customer level", "max_ever_dpd", "max_dpd_ever_reconciled", "int"),
        take("financial applicant age", "financial_applicant_age", "a1_tape_age", "int"),
        derive("FOIR", "foir",
               lambda: F.round(F.col("foir_wo_insurance").try_cast("decimal(10,4)") / 100.0, 4),
               ["foir_wo_insurance"], "decimal(15,4)"),
        derive("Annual Income", "annual_income",
               lambda: F.col("total_eligible_income").try_cast("decimal(18,2)") * 12,
               ["total_eligible_income"], "decimal(21,2)"),
        blank("Legal Report ", "legal_report"),
        take("CERSAI ID", "sz_cersai_sec_int_id"),
        take("CERSAI Registration date", "dt_cersai", dtype="date"),
    ]


def top_asset_marks(asset: DataFrame) -> dict[str, Column]:
    """Marks computed on the top asset row itself, so a loan without assets keeps them NULL."""
    present = [c for c in ("sz_address_1", "sz_address_2", "sz_address_3") if c in asset.columns]
    plot = (F.upper(F.trim(F.col("property_type"))).contains("PLOT")
            | F.upper(F.trim(F.col("sz_subtype"))).contains("PLOT"))
    return {
        "under_construction_flag": F.coalesce(F.col("is_under_construction"), F.lit("N")),
        "open_plot_flag": F.when(F.coalesce(plot, F.lit(False)), F.lit("Y")).otherwise(F.lit("N")),
        "property_address": fields.format_address(*present) if present else F.lit(None).cast("string"),
    }


def tape_loans(book: Book, ids: DataFrame | None) -> DataFrame:
    """The tape's loans: the listed home-equity loans, or the whole home-equity universe."""
    if ids is None:
        return book.loans.filter((F.col("entity") == HOME_EQUITY_ENTITY) & he_universe_filter())
    return listed(book.loans, ids)


def sanction_tape(book: Book, ids: DataFrame | None, as_of: dt.date) -> DataFrame:
    """One row per tape loan that has an application, in the 132-column layout.

    ``ids`` is a sale list; ``None`` takes every home-equity universe loan of
    the home-equity book and uses the whole-book wording of the subsidy header.
    """
    return render(sanction_tape_rows(book, ids, as_of), tape_layout(bulk=ids is None))


def sanction_tape_rows(book: Book, ids: DataFrame | None, as_of: dt.date) -> DataFrame:
    """The joined inputs of the tape, before the layout picks and names its columns."""
    dates = ReportingDates.for_run(as_of)
    loans = tape_loans(book, ids).withColumnRenamed("sz_risk_grade", "loan_risk_grade")
    keys = loans.select(*LOAN_KEY)
    app_keys = loans.select(*APP_KEY).distinct()
    apps = book.applications.select(
        *APP_KEY, "branch", "region", F.col("sanction_date").alias("app_sanction_date"),
        F.col("sanction_amount").alias("app_sanction_amount"), "foir_wo_insurance", "total_eligible_income",
        F.col("cibil_score").alias("app_cibil_score"), F.col("sz_risk_grade").alias("app_risk_grade"))
    la = loans.join(apps, APP_KEY)

    def by_loan(df: DataFrame) -> DataFrame:
        return df.join(keys, LOAN_KEY, "left_semi")

    parties = book.applicants.join(app_keys, APP_KEY, "left_semi")
    pivot = applicant_pivot(parties)
    address = borrower_address(loans.select(*LOAN_KEY, "sz_application_no"), parties,
                               book.contacts.join(app_keys, APP_KEY, "left_semi")).drop("i_applicant_id")
    assets = book.assets.join(app_keys, APP_KEY, "left_semi")
    asset = (top_asset(assets, TOP_ASSET_FIELDS)
             .withColumnsRenamed({"top_value": "collateral_value", "city": "property_city",
                                  "state": "property_state", "sz_postal_code": "property_pincode"})
             .drop("asset_count"))
    asset = asset.withColumns(top_asset_marks(asset))
    monthly = tape_status_summary(by_loan(book.status_monthly), as_of)
    daily = by_loan(book.provisions).groupBy(*LOAN_KEY).agg(F.max("i_dpd").alias("max_dpd_daily"))
    disb = by_loan(book.disbursements)
    constitution = first_tranche(disb).select(*LOAN_KEY, "constitution")
    advance = advance_summary(disb)
    due = next_due_date(by_loan(book.installments), as_of).select(*LOAN_KEY, "next_due_date")
    bounces = bounce_history_strings(by_loan(book.presentations), dates).select(
        *LOAN_KEY, "bounce_str_12m", "bounce_str_all")
    docs = pdd_status(book.loan_documents.join(
        keys.withColumnRenamed("sz_loan_account_no", "loan_acc_no"), ["entity", "loan_acc_no"], "left_semi")
    ).withColumnRenamed("loan_acc_no", "sz_loan_account_no")
    serial = serial_number(la.select("sz_loan_account_no"), "sz_loan_account_no")
    rows = (la.join(pivot, APP_KEY, "left")
            .join(address, LOAN_KEY, "left")
            .join(asset, APP_KEY, "left")
            .join(monthly, LOAN_KEY, "left")
            .join(daily, LOAN_KEY, "left")
            .join(constitution, LOAN_KEY, "left")
            .join(advance, LOAN_KEY, "left")
            .join(due, LOAN_KEY, "left")
            .join(bounces, LOAN_KEY, "left")
            .join(docs, LOAN_KEY, "left")
            .join(serial, "sz_loan_account_no", "left")
            .withColumn("a1_tape_age", fields.tape_age("a1_dob", as_of))
            .withColumn("max_dpd_ever_reconciled",
                        F.greatest(F.coalesce("max_dpd_monthly", F.lit(0)), F.coalesce("max_dpd_daily", F.lit(0)))))
    return rows


def sanction_tape_listed(book: Book, ids: DataFrame, as_of: dt.date) -> DataFrame:
    return sanction_tape(book, ids, as_of)


def sanction_tape_bulk(book: Book, as_of: dt.date) -> DataFrame:
    return sanction_tape(book, None, as_of)
