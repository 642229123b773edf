"""Runnable jobs: one function per report, each taking ``(spark, book_dir)``.

``book_dir`` is the folder holding the loan-book extracts. Jobs that measure
history take ``as_of``, the run date; the cutoff is the last day of the month
before it. The default run date is the one the current extract was taken for.
Jobs that write a file, run a stream or number rows start Spark jobs at once;
the others return a lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpool.functions.dates import ReportingDates
from loanpool.operators import (cash_flows, collateral, conduct, customer, history, linked, membership, parties, quality,
                                receipts, serial, universe)
from loanpool.plans import (flag_reports, layouts, party_tapes, rule_flags, sanction_tape, screening, selected_pool,
                            tape_quality, upload_bundle)
from loanpool.plans import tape_release as release
from loanpool.session import run_folder
from loanpool.sources import load, sale_list, sinks
from loanpool.sources.book import Book
from loanpool.sources.schemas import HOME_EQUITY_ENTITY
from loanpool.streaming import features as stream_features

# Run date of the current loan-book extract: its last complete month end is
# 2026-04-30, which is the cutoff every history window counts back from.
DEFAULT_AS_OF = dt.date(2026, 5, 6)


def _book(spark: SparkSession, book_dir: str) -> Book:
    return Book(spark, book_dir)


def _dates(as_of: dt.date | str | None) -> ReportingDates:
    return ReportingDates.for_run(as_of or DEFAULT_AS_OF)


# ---------------------------------------------------------------- universes and lists

def he_universe(spark: SparkSession, book_dir: str) -> DataFrame:
    return universe.he_universe(_book(spark, book_dir).loans)


def msme_universe(spark: SparkSession, book_dir: str) -> DataFrame:
    return universe.msme_universe(_book(spark, book_dir).loans)


def restructured_loans(spark: SparkSession, book_dir: str) -> DataFrame:
    return membership.restructured_loans(_book(spark, book_dir).restructures)


def serviceable_pincodes(spark: SparkSession, book_dir: str) -> DataFrame:
    return membership.serviceable_pincodes(_book(spark, book_dir).serviceable_pins)


def pending_pdd_applications(spark: SparkSession, book_dir: str) -> DataFrame:
    return membership.pending_pdd_applications(_book(spark, book_dir).loan_documents)


def membership_flags(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return membership.membership_flags(b.loans, b.applicants, b.contacts, b.restructures, b.serviceable_pins,
                                       b.loan_documents)


# ---------------------------------------------------------------- collateral and tranches

def collateral_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return collateral.collateral_summary(_book(spark, book_dir).assets)


def top_asset(spark: SparkSession, book_dir: str) -> DataFrame:
    return collateral.top_asset(_book(spark, book_dir).assets)


def advance_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return history.advance_summary(_book(spark, book_dir).disbursements)


def first_tranche(spark: SparkSession, book_dir: str) -> DataFrame:
    return history.first_tranche(_book(spark, book_dir).disbursements)


def pdd_status(spark: SparkSession, book_dir: str) -> DataFrame:
    return membership.pdd_status(_book(spark, book_dir).loan_documents)


# ---------------------------------------------------------------- history

def dpd_summary(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.dpd_summary(_book(spark, book_dir).status_monthly, _dates(as_of))


def dpd_roll_rates(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.dpd_roll_rates(_book(spark, book_dir).status_monthly, _dates(as_of))


def vintage_delinquency(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    return history.vintage_delinquency(b.loans, b.status_monthly, _dates(as_of))


def bounce_counts(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.bounce_counts(_book(spark, book_dir).presentations, _dates(as_of))


def bounce_grace_counts(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.bounce_grace_counts(_book(spark, book_dir).presentations, _dates(as_of))


def dpd_history_string(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.dpd_history_string(_book(spark, book_dir).status_monthly, _dates(as_of))


def bounce_history_string(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.bounce_history_strings(_book(spark, book_dir).presentations, _dates(as_of))


def peak_dpd_reconciled(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return history.peak_dpd_reconciled(b.status_monthly, b.provisions)


def schedule_summary(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.schedule_summary(_book(spark, book_dir).installments, _dates(as_of))


def next_due_date(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.next_due_date(_book(spark, book_dir).installments, _dates(as_of).as_of)


def pool_cash_flows(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    pool = universe.he_universe(b.loans).where(F.col("entity") == HOME_EQUITY_ENTITY)
    return cash_flows.pool_cash_flows(pool, b.installments, _dates(as_of).cutoff)


def month_end_snapshot(spark: SparkSession, book_dir: str, as_of: dt.date | None = None,
                       live_only: bool = False) -> DataFrame:
    return history.month_end_snapshot(_book(spark, book_dir).status_monthly, _dates(as_of), live_only)


def status_as_of(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return history.status_as_of(_book(spark, book_dir).status_monthly, _dates(as_of))


def rolling_dpd_peaks(spark: SparkSession, book_dir: str) -> DataFrame:
    """The worst delay of each loan over the 6, 12 and 18 months before every month end."""
    return conduct.rolling_dpd_peaks(_book(spark, book_dir).status_monthly)


def bounce_outcomes(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How each bounced instalment's loan stood before, and whether it fell behind soon after."""
    b = _book(spark, book_dir)
    return conduct.bounce_outcomes(b.presentations, b.status_monthly, _dates(as_of))


def receipt_allocation(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Which receipt paid which home-equity instalment, the oldest first, and what is still unpaid."""
    b = _book(spark, book_dir)
    own = F.col("entity") == HOME_EQUITY_ENTITY
    dues, received = receipts.receipts_on_due_dates(b.installments.where(own), b.presentations.where(own), _dates(as_of).cutoff)
    return receipts.allocate_receipts(dues, received).drop("entity")


# ---------------------------------------------------------------- parties and customers

def clean_bureau_score(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.clean_bureau_score(_book(spark, book_dir).applicants)


def profile_type(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.profile_types(_book(spark, book_dir).applicants)


def customer_type(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.customer_types(_book(spark, book_dir).applicants)


def rank_applicants(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.rank_applicants(_book(spark, book_dir).applicants)


def application_parties(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.application_parties(_book(spark, book_dir).applicants)


def coapplicant_name_split(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.coapplicant_name_split(_book(spark, book_dir).applicants)


def borrower_address(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return parties.borrower_address(b.loans, b.applicants, b.contacts)


def applicant_pivot(spark: SparkSession, book_dir: str) -> DataFrame:
    return parties.applicant_pivot(_book(spark, book_dir).applicants)


def borrower_ages(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    return parties.borrower_ages(b.loans, b.applicants, _dates(as_of).as_of)


def active_loan_count(spark: SparkSession, book_dir: str) -> DataFrame:
    return customer.active_loan_count(_book(spark, book_dir).loans)


def customer_exposure(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return customer.customer_exposure(b.loans, b.applicants)


def customer_npa_count(spark: SparkSession, book_dir: str) -> DataFrame:
    return customer.customer_npa_count(_book(spark, book_dir).status_monthly)


def linked_loan_groups(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return linked.linked_loan_groups(b.loans, b.applications, b.applicants)


def parent_loan(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return customer.parent_loan(b.applicants, b.loans)


def udyam_lookup(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return membership.udyam_lookup(b.applicants, b.udyam)


def legal_constitution(spark: SparkSession, book_dir: str) -> DataFrame:
    from loanpool.functions.fields import legal_constitution as rule
    a = _book(spark, book_dir).applicants
    orgs = a.filter(F.col("sz_org_name").isNotNull() | (F.col("sz_appl_category_code") == "O"))
    return orgs.select("entity", "sz_application_no", "i_applicant_id", "sz_org_constitution", "sz_org_name",
                       "sz_resi_status",
                       rule("sz_org_constitution", "sz_org_name", "sz_resi_status").alias("legal_constitution"))


def repayment_account(spark: SparkSession, book_dir: str) -> DataFrame:
    """Per applicant: the account flagged for repayment (NULL when the book holds no accounts)."""
    b = _book(spark, book_dir)
    parties_ = b.applicants.select("entity", "sz_application_no", "i_applicant_id", "sz_appl_type_code")
    return parties.bank_lookup(parties_, b.bank_accounts, strip_prefix=True).select(
        "entity", "sz_application_no", "i_applicant_id", "sz_appl_type_code", "sz_bank_name", "sz_branch_name",
        "sz_ifsc", "sz_account_no", "c_use_for_repayment_yn", "i_srno")


# ---------------------------------------------------------------- rule flags

def loan_seasoning(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.loan_seasoning(b.loans, b.assets, _dates(as_of).as_of)


def funding_rule_flags(spark: SparkSession, book_dir: str) -> DataFrame:
    return rule_flags.funding_rule_flags(_book(spark, book_dir).loans)


def loan_term_rule_flags(spark: SparkSession, book_dir: str) -> DataFrame:
    return rule_flags.loan_term_rule_flags(_book(spark, book_dir).loans)


def conduct_rule_flags(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.conduct_rule_flags(b.loans, b.status_monthly, b.presentations, b.restructures, _dates(as_of))


def bajaj_bounce_rule(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.bajaj_bounce_rule(b.loans, b.assets, b.presentations, _dates(as_of))


def occupation_rule(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.occupation_rule(b.loans, b.applicants)


def collateral_rule_flags(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.collateral_rule_flags(b.loans, b.applications, b.assets)


def age_rule_flags(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.age_rule_flags(b.loans, b.applicants, _dates(as_of).as_of)


def bajaj_ltv_rule(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.bajaj_ltv_rule(b.loans, b.applicants, b.assets)


def msme_product_flag(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return rule_flags.msme_product_flag(b.loans, b.applications)


# ---------------------------------------------------------------- screening

def _screened_and_written(screened: DataFrame, segment: str, out_dir: str | None) -> DataFrame:
    """Write the run's rows once, export the delimited screening file from them, and return them."""
    folder = out_dir or run_folder(screened.sparkSession, f"{segment}_screening")
    screened.write.parquet(f"{folder}/{segment}_rows")
    rows = screened.sparkSession.read.parquet(f"{folder}/{segment}_rows")
    sinks.write_screening_csv(rows, folder, segment)
    return rows


def screen_he_pool(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Screen the home-equity pool, write the run's screening file and return its rows."""
    return _screened_and_written(screening.screen_he(_book(spark, book_dir), _dates(as_of).as_of), "he", out_dir)


def screen_msme_pool(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Screen the small-business pool, write the run's screening file and return its rows."""
    return _screened_and_written(screening.screen_msme(_book(spark, book_dir), _dates(as_of).as_of), "msme", out_dir)


def pool_summary(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return screening.pool_summary(screening.screen_he(_book(spark, book_dir), _dates(as_of).as_of))


def msme_pool_summary(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return screening.msme_pool_summary(screening.screen_msme(_book(spark, book_dir), _dates(as_of).as_of))


def legacy_buyer_tiers(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    screened = screening.screen_msme(_book(spark, book_dir), _dates(as_of).as_of, legacy_tiers=True)
    return screened.select("entity", "sz_loan_account_no", "i_applicant_id", "cibil_score", "sz_appl_category_code",
                           "abfl_hard_filter_pass", "eligible_abfl_700", "eligible_abfl_675",
                           "eligible_abfl_legacy_700", "eligible_abfl_legacy_675")


# ---------------------------------------------------------------- checks

def fill_rate_report(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.check_fill_rate(_book(spark, book_dir).loans)


def duplicate_loan_check(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.check_unique(_book(spark, book_dir).loans, "sz_loan_account_no")


def pan_format_check(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.check_pattern(_book(spark, book_dir).applicants, ["sz_id2", "sz_panno"], quality.PAN_PATTERN)


def score_range_check(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return quality.check_score_range(b.applicants.select(F.col("sz_cibil_score").alias("v")),
                                     "applicants.sz_cibil_score").unionByName(
        quality.check_score_range(b.applications.select(F.col("cibil_score").alias("v")),
                                  "applications.cibil_score"))


def gender_enum_check(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.gender_enum_check(_book(spark, book_dir).applicants)


def sanction_date_check(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return quality.check_date_range(_book(spark, book_dir).loans, "sanction_date", quality.SANCTION_DATE_FLOOR,
                                    _dates(as_of).as_of)


def borrower_profile_distribution(spark: SparkSession, book_dir: str) -> DataFrame:
    b = _book(spark, book_dir)
    return quality.profile_distribution(universe.applicants_by_role(b.applicants))


# ---------------------------------------------------------------- loading and numbering

def book_load_report(spark: SparkSession, book_dir: str) -> DataFrame:
    """Check and copy the extracts (partitioned by entity) to a run folder, and report on the copy."""
    return load.load_book(spark, book_dir, run_folder(spark, "book_load"))


def loan_base(spark: SparkSession, book_dir: str) -> DataFrame:
    """The base screening row of every home-equity universe loan."""
    b = _book(spark, book_dir)
    return screening.loan_base(b, universe.he_universe(b.loans, columns=None))


def tape_serial_number(spark: SparkSession, book_dir: str) -> DataFrame:
    """Home-equity universe loans numbered 1..N in loan-number order."""
    loans = universe.he_universe(_book(spark, book_dir).loans, columns=None)
    he = loans.filter(F.col("entity") == HOME_EQUITY_ENTITY).select("sz_loan_account_no")
    return serial.serial_number(he, "sz_loan_account_no")


# ---------------------------------------------------------------- streams

def status_snapshot_upsert(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the status extract into a current-status table and return that table.

    A run with the ``out_dir`` of an earlier one goes on where that one stopped.
    """
    path = _book(spark, book_dir).path("status_monthly")
    return stream_features.status_snapshot_upsert(spark, path, out_dir or run_folder(spark, "status_snapshot_upsert"))


def streaming_dpd_summary(spark: SparkSession, book_dir: str, as_of: dt.date | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Stream the status extract into per-loan delinquency features at the cutoff."""
    path = _book(spark, book_dir).path("status_monthly")
    return stream_features.streaming_dpd_summary(spark, path, out_dir or run_folder(spark, "streaming_dpd_summary"),
                                                 _dates(as_of))


def streaming_bounce_counts(spark: SparkSession, book_dir: str, as_of: dt.date | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Stream the presentation extract into per-loan valid-bounce counts."""
    path = _book(spark, book_dir).path("presentations")
    return stream_features.streaming_bounce_counts(spark, path, out_dir or run_folder(spark, "streaming_bounce_counts"),
                                                   _dates(as_of))


# ---------------------------------------------------------------- flag reports

def he_flag_report(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The home-equity buyer's eighteen-flag report at the cutoff."""
    return flag_reports.he_flag_report(_book(spark, book_dir), _dates(as_of))


def primary_rejection_reason(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The first failed reason of each home-equity loan under the flag-report policy."""
    return flag_reports.primary_rejection_reason(_book(spark, book_dir), _dates(as_of))


def msme_flag_report(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The small-business buyer's thirty-three-flag report at the cutoff."""
    return flag_reports.msme_flag_report(_book(spark, book_dir), _dates(as_of))


def eligibility_changes(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Which home-equity loans passed or failed other rules than a month before, and which entered or left the pool."""
    return flag_reports.eligibility_changes(_book(spark, book_dir), _dates(as_of))


# ---------------------------------------------------------------- tapes

def sanction_tape_bulk(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The 132-column sanction tape over every home-equity universe loan of the home-equity book."""
    return sanction_tape.sanction_tape_bulk(_book(spark, book_dir), _dates(as_of).as_of)


def column_provenance(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per column of the whole-book sanction tape: provenance and fill count."""
    rows = sanction_tape.sanction_tape_rows(_book(spark, book_dir), None, _dates(as_of).as_of)
    layout = sanction_tape.tape_layout(bulk=True)
    return layouts.column_provenance(layouts.render(rows, layout), layout, rows.columns)


def applicant_tape(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, mode: str = "675",
                   institution: str | None = None) -> DataFrame:
    """The 66-column applicant tape for both pools' loans at the score tier."""
    return party_tapes.applicant_tape(_book(spark, book_dir), _dates(as_of).as_of, mode, institution)


def coapplicant_tape(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, mode: str = "675",
                     institution: str | None = None) -> DataFrame:
    """The 13-column co-applicant tape for both pools' loans at the score tier."""
    return party_tapes.coapplicant_tape(_book(spark, book_dir), _dates(as_of).as_of, mode, institution)


def split_by_pool(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, mode: str = "675",
                  out_dir: str | None = None) -> DataFrame:
    """Write the applicant tape as one delimited output per pool and read the outputs back."""
    tape = applicant_tape(spark, book_dir, as_of, mode)
    folder = out_dir or run_folder(spark, "applicant_tape")
    sinks.write_split_by_pool(tape, party_tapes.applicant_layout(None), folder, "applicant",
                              order=["account_number", "customer_id"])
    return sinks.read_sheet(spark, f"{folder}/applicant").withColumnRenamed("_pool", "pool")


def screening_csv_export(spark: SparkSession, book_dir: str, as_of: dt.date | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write both segments' screening files under run-stamped names and read them back."""
    folder = out_dir or run_folder(spark, "screening")
    stamp = sinks.run_stamp()
    parts = []
    for segment, screen in (("he", screening.screen_he), ("msme", screening.screen_msme)):
        path = sinks.write_screening_csv(screen(_book(spark, book_dir), _dates(as_of).as_of), folder, segment, stamp)
        parts.append(sinks.read_sheet(spark, path).withColumn("SEGMENT", F.lit(segment)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def tape_quality_report(spark: SparkSession, book_dir: str, as_of: dt.date | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the whole-book sanction tape to a run folder, then run the quality checks on it."""
    run = _dates(as_of).as_of
    rows = sanction_tape.sanction_tape_rows(_book(spark, book_dir), None, run)
    layout = sanction_tape.tape_layout(bulk=True)
    path = f"{out_dir or run_folder(spark, 'sanction_tape')}/tape"
    layouts.render(rows, layout).write.parquet(path)
    return tape_quality.tape_quality_report(spark.read.parquet(path), layout, run, rows.columns)


def bulk_tape_checks(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whether the whole-book sanction tape can be released: required values, repeats and plausible figures."""
    return tape_quality.bulk_tape_checks(sanction_tape_bulk(spark, book_dir, as_of))


def party_tape_checks(spark: SparkSession, book_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per pool, the rows, loans, repeats and blank required values of both party tapes."""
    return tape_quality.party_tape_checks({"applicant": applicant_tape(spark, book_dir, as_of),
                                           "coapplicant": coapplicant_tape(spark, book_dir, as_of)})


def tape_release(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, mode: str = "675", out_dir: str | None = None) -> DataFrame:
    """Write both party tapes for the buyer without the loans that have gaps, and tell per loan what was released and why not."""
    tapes = {"applicant": (applicant_tape(spark, book_dir, as_of, mode), party_tapes.applicant_layout(None)),
             "coapplicant": (coapplicant_tape(spark, book_dir, as_of, mode), party_tapes.coapplicant_layout(None))}
    return release.release_tapes(tapes, out_dir or run_folder(spark, "tape_release"))


# ---------------------------------------------------------------- the selected pool

def pool_stratification(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, mode: str = "675") -> DataFrame:
    """The selected pools broken down by region, product, repayment mode, ticket size, rate and year."""
    return selected_pool.pool_stratification(selected_pool.selected_loans(_book(spark, book_dir), _dates(as_of), mode))


def pool_within_limits(spark: SparkSession, book_dir: str, as_of: dt.date | None = None, mode: str = "675") -> DataFrame:
    """The selected loans, and which of them a sale within limits per region and customer takes."""
    return selected_pool.pool_within_limits(selected_pool.selected_loans(_book(spark, book_dir), _dates(as_of), mode))


# ---------------------------------------------------------------- jobs for a supplied sale list

def _listed(spark: SparkSession, list_path: str) -> DataFrame:
    return sale_list.loan_id_list(sale_list.read_sale_list(spark, list_path))


def sanction_tape_for_list(spark: SparkSession, book_dir: str, list_path: str,
                           as_of: dt.date | None = None) -> DataFrame:
    """The 132-column sanction tape for the loans of a supplied sale list."""
    return sanction_tape.sanction_tape_listed(_book(spark, book_dir), _listed(spark, list_path), _dates(as_of).as_of)


def coapplicant_kyc_tape_for_list(spark: SparkSession, book_dir: str, list_path: str) -> DataFrame:
    """The co-applicant KYC tape for the loans of a supplied sale list."""
    return party_tapes.coapplicant_kyc_tape(_book(spark, book_dir), _listed(spark, list_path))


def upload_bundle_for_list(spark: SparkSession, book_dir: str, list_path: str, as_of: dt.date | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Write the eleven upload sheets and the master list for a supplied sale list; returns the audited manifest."""
    raw = sale_list.read_sale_list(spark, list_path)
    folder = out_dir or run_folder(spark, "upload_bundle")
    return upload_bundle.run_upload_bundle(_book(spark, book_dir), raw, _dates(as_of).as_of, folder)
