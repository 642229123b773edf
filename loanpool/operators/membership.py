"""Membership lists and the 0/1 marks built from them.

Restructured loans, serviceable postcodes and applications with pending
documents are reduced to distinct keys first, so marking a loan is a left join
that can never duplicate it. The postcode list is a fixed reference list; Spark
broadcasts it on its own when its measured size is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpool.functions.text import spread_missing
from loanpool.operators.universe import applicants_by_role


def restructured_loans(restructures: DataFrame) -> DataFrame:
    """Loan numbers mapped exactly to 'Restructuring', unchanged and distinct."""
    return (restructures.filter(F.col("universe_mapping_rest_saha") == "Restructuring")
            .select("loan_number").distinct())


def serviceable_pincodes(pins: DataFrame) -> DataFrame:
    """Distinct trimmed postcodes, without NULL or blank values."""
    p = F.trim(F.col("pincode"))
    return pins.select(p.alias("pincode")).filter(F.col("pincode").isNotNull() & (F.col("pincode") != "")).distinct()


def pending_pdd_applications(documents: DataFrame) -> DataFrame:
    """Applications with an unreceived post-disbursement document that is not deleted."""
    rows = documents.filter(
        (F.col("otc_pdd") == "PDD")
        & F.lower(F.col("doc_receivd_flag")).isin("n", "no")
        & (F.col("is_deleted") == F.lit(False))
        & F.col("sz_application_no").isNotNull())
    return rows.select("entity", "sz_application_no").distinct()


def pdd_status(documents: DataFrame) -> DataFrame:
    """Per loan: 'N' when a critical post-disbursement document is pending, else 'Y',
    and the pending document names joined by '; ' in name order.

    A row is pending when it is a PDD, its criticality text contains 'critical'
    (which includes 'Non-Critical'), and its received flag is present and not YES.
    """
    live = documents.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    pending = ((F.upper(F.col("otc_pdd")) == "PDD")
               & F.lower(F.trim(F.col("critical"))).contains("critical")
               & F.col("doc_receivd_flag").isNotNull()
               & (F.upper(F.trim(F.col("doc_receivd_flag"))) != "YES"))
    pending = F.coalesce(pending, F.lit(False))
    name = F.trim(F.col("document_name"))
    label = F.coalesce(F.when(name != "", name), F.when(F.trim(F.col("document_desc")) != "", F.trim(F.col("document_desc"))),
                       F.lit("Unknown Doc"))
    agg = live.groupBy("entity", "loan_acc_no").agg(
        F.count_if(pending).alias("_n"),
        F.sort_array(F.collect_list(F.when(pending, F.struct(
            F.col("document_name").isNull().alias("k0"), F.col("document_name").alias("k1"),
            label.alias("label"))))).alias("_docs"),
    )
    return agg.select(
        "entity", "loan_acc_no",
        F.when(F.col("_n") > 0, F.lit("N")).otherwise(F.lit("Y")).alias("pdd_complete"),
        F.when(F.col("_n") > 0, F.array_join(F.transform("_docs", lambda d: d["label"]), "; ")).alias("pending_docs"),
    )


def serviceable_applications(applicants: DataFrame, contacts: DataFrame, pins: DataFrame) -> DataFrame:
    """Applications with a borrower contact whose trimmed postcode is serviceable."""
    borrowers = applicants_by_role(applicants).select("entity", "sz_application_no", "i_applicant_id")
    postcodes = contacts.select("entity", "sz_application_no", "i_applicant_id",
                                F.trim(F.col("current_sz_postal_code")).alias("pincode"))
    matched = (borrowers.join(postcodes, ["entity", "sz_application_no", "i_applicant_id"])
               .join(serviceable_pincodes(pins), "pincode", "left_semi"))
    return matched.select("entity", "sz_application_no").distinct()


def membership_flags(loans: DataFrame, applicants: DataFrame, contacts: DataFrame, restructures: DataFrame,
                     pins: DataFrame, documents: DataFrame) -> DataFrame:
    """Per loan: 0/1 marks for restructured, serviceable borrower postcode, pending PDD."""
    base = loans.select("entity", "sz_loan_account_no", "sz_application_no")
    restructured = restructured_loans(restructures).select(
        F.col("loan_number").alias("sz_loan_account_no"), F.lit(1).alias("_r"))
    serviceable = serviceable_applications(applicants, contacts, pins).withColumn("_s", F.lit(1))
    pending = pending_pdd_applications(documents).withColumn("_p", F.lit(1))
    out = (base.join(restructured, "sz_loan_account_no", "left")
           .join(serviceable, ["entity", "sz_application_no"], "left")
           .join(pending, ["entity", "sz_application_no"], "left"))
    return out.select(
        "entity", "sz_loan_account_no",
        F.coalesce("_r", F.lit(0)).cast("int").alias("is_restructured"),
        F.coalesce("_s", F.lit(0)).cast("int").alias("is_serviceable"),
        F.coalesce("_p", F.lit(0)).cast("int").alias("has_pending_pdd"),
    )


def udyam_lookup(applicants: DataFrame, udyam: DataFrame) -> DataFrame:
    """Per borrower: its normalised registration number and the highest enterprise type
    the registry records for it.

    The borrower's number is upper-cased, stripped of the 'UDYAM-' prefix and
    trimmed; the registry's is only upper-cased and trimmed.
    """
    key = F.trim(F.regexp_replace(F.upper(F.col("udyam_aadhar_number")), "UDYAM-", ""))
    borrowers = applicants_by_role(applicants).select(
        "entity", "sz_application_no", "i_applicant_id", "udyam_aadhar_number", key.alias("udyam_key"))
    registry = (udyam.groupBy(F.trim(F.upper(F.col("udyamregistrationno"))).alias("_registered"))
                .agg(F.max("enterprisetype_1").alias("udyam_enterprise_type")).where("_registered <> ''"))
    return borrowers.join(registry, spread_missing("udyam_key", "sz_application_no") == F.col("_registered"), "left").select(
        "entity", "sz_application_no", "i_applicant_id", "udyam_aadhar_number", "udyam_key",
        "udyam_enterprise_type")
