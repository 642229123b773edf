"""Parties of an application: scores, profiles, ranking, pivots and addresses.

Party-level windows are partitioned by application, whose groups are small
(a handful of parties), so they never concentrate skewed keys in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.functions.text import col
from loanpool.operators.universe import applicants_by_role

PARTY_KEY = ["entity", "sz_application_no", "i_applicant_id"]


def clean_bureau_score(applicants: DataFrame) -> DataFrame:
    """Per party: the screening score, a valid score of 300 or more, else -1."""
    return applicants.select(*PARTY_KEY, fields.clean_score("sz_cibil_score").alias("cibil_score"))


def profile_types(applicants: DataFrame) -> DataFrame:
    """Per party: SALARIED, SENP or OTHER, and whether a Udyam number is on file."""
    return applicants.select(*PARTY_KEY, fields.profile_type("income_program").alias("profile_type"),
                             fields.has_udyam("udyam_aadhar_number").alias("has_udyam"))


def customer_types(applicants: DataFrame) -> DataFrame:
    """Per party: customer type and subtype as the sanction tape reports them."""
    return applicants.select(*PARTY_KEY,
                             fields.customer_type("person_name", "sz_org_name").alias("customer_type"),
                             fields.customer_subtype("sz_salary_typ").alias("customer_subtype"))


def rank_applicants(applicants: DataFrame) -> DataFrame:
    """Number each application's parties: borrowers first, then the rest, by applicant id."""
    return applicants.select(*PARTY_KEY, "sz_appl_type_code", _rank().alias("seq"))


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("entity", "sz_application_no").orderBy(
        F.when(F.col("sz_appl_type_code") == "BORROWER", 0).otherwise(1), F.col("i_applicant_id"))).cast("int")


def number_coapplicants(coborrowers: DataFrame, key: str = "sz_loan_account_no") -> DataFrame:
    """Label each co-borrower of a loan 'Co-Applicant n' in applicant-id order."""
    w = Window.partitionBy("entity", key).orderBy("i_applicant_id")
    n = F.row_number().over(w)
    return coborrowers.withColumn("coapplicant_seq", n).withColumn(
        "coapplicant_label", F.concat(F.lit("Co-Applicant "), F.col("coapplicant_seq").cast("string")))


def application_parties(applicants: DataFrame) -> DataFrame:
    """Per application: income considered, co-borrower count and organisation counts per role."""
    role = F.col("sz_appl_type_code")
    cat = F.col("sz_appl_category_code")
    considered = (role == "BORROWER") | ((role == "COBORROWER") & ((F.col("c_incm_consid") == "Y") | (cat == "O")))
    co = F.count_if(role == "COBORROWER")
    return applicants.groupBy("entity", "sz_application_no").agg(
        F.sum(F.when(considered, F.col("final_income"))).cast("decimal(18,2)").alias("income_at_application"),
        F.when(co > 0, co).alias("count_co_applicant"),
        F.count_if((role == "BORROWER") & (cat == "O")).alias("org_borrower_count"),
        F.count_if((role == "COBORROWER") & (cat == "O")).alias("org_coborrower_count"),
        F.count_if((role == "GUARANTOR") & (cat == "O")).alias("org_guarantor_count"),
    )


def coapplicant_name_split(applicants: DataFrame) -> DataFrame:
    """Co-borrowers' person names split into first, middle and last name."""
    first, middle, last = fields.split_name("person_name")
    return applicants_by_role(applicants, "COBORROWER").select(
        *PARTY_KEY, first.alias("first_name"), middle.alias("middle_name"), last.alias("last_name"))


def loan_borrowers(loans: DataFrame, applicants: DataFrame, loan_columns: list[str],
                   party_columns: list[str]) -> DataFrame:
    """Loans left-joined to their borrowers: one row per loan and borrower, or one
    row with NULL party columns when the application has no borrower."""
    borrowers = applicants_by_role(applicants).select("entity", "sz_application_no", "i_applicant_id",
                                                      *party_columns)
    base = loans.select("entity", "sz_loan_account_no", "sz_application_no",
                        *[c for c in loan_columns if c not in ("entity", "sz_loan_account_no", "sz_application_no")])
    return base.join(borrowers, ["entity", "sz_application_no"], "left")


def borrower_ages(loans: DataFrame, applicants: DataFrame, as_of: dt.date) -> DataFrame:
    """Per loan and borrower: current age and age at maturity (0 and 999 when dates are missing)."""
    rows = loan_borrowers(loans, applicants, ["maturity_date"], ["dt_birth_date"])
    return rows.select("entity", "sz_loan_account_no", "i_applicant_id",
                       fields.age_current("dt_birth_date", as_of).alias("age_current"),
                       fields.age_at_maturity("dt_birth_date", "maturity_date").alias("age_at_maturity"))


def borrower_address(loans: DataFrame, applicants: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per loan: the current address of its lowest-id borrower that has a contact row."""
    borrowers = applicants_by_role(applicants).select("entity", "sz_application_no", "i_applicant_id")
    addr = fields.format_address("current_sz_address_1", "current_sz_address_2", "current_sz_address_3")
    with_contact = borrowers.join(
        contacts.select("entity", "sz_application_no", "i_applicant_id", addr.alias("customer_address"),
                        "current_city", "current_state", "current_sz_postal_code"),
        ["entity", "sz_application_no", "i_applicant_id"])
    rows = loans.select("entity", "sz_loan_account_no", "sz_application_no").join(
        with_contact, ["entity", "sz_application_no"])
    payload = F.struct("i_applicant_id", "customer_address", "current_city", "current_state", "current_sz_postal_code")
    agg = rows.groupBy("entity", "sz_loan_account_no").agg(F.min(payload).alias("_a"))
    return agg.select("entity", "sz_loan_account_no", "_a.*")


# Attributes of the first party slot and of slots 2 to 9 in the sanction tape.
PRIMARY_SLOT_FIELDS = ("name", "gender", "cust_type", "is_financial", "subtype", "senp_sep", "occupation",
                       "dob", "pan", "cibil")
OTHER_SLOT_FIELDS = ("name", "cust_type", "subtype", "dob", "pan", "relation")


def applicant_pivot(applicants: DataFrame, slots: int = 9) -> DataFrame:
    """One row per application with party attributes in ordered slots.

    Slot 1 (the first-ranked party, normally the borrower) carries ten
    attributes; slots 2 to ``slots`` carry six. Parties beyond the last slot
    are left out. The pivot is a single grouped aggregation with one
    conditional ``max`` per slot and attribute.
    """
    values = applicants.select(
        *PARTY_KEY, _rank().alias("seq"),
        fields.party_name().alias("name"), F.col("c_gender").alias("gender"),
        fields.customer_type("person_name", "sz_org_name").alias("cust_type"),
        F.col("c_incm_consid").alias("is_financial"),
        fields.customer_subtype("sz_salary_typ").alias("subtype"),
        F.when(F.upper(F.trim(F.col("sz_salary_typ"))).isin("SENP", "SEP"),
               F.upper(F.trim(F.col("sz_salary_typ")))).alias("senp_sep"),
        F.col("sz_primary_occupation").alias("occupation"),
        F.col("dt_birth_date").alias("dob"), F.nullif(F.trim(fields.party_pan()), F.lit("")).alias("pan"),
        F.col("sz_cibil_score").alias("cibil"), F.col("sz_relation_to_main_applicant").alias("relation"))
    rows = values.filter(F.col("seq") <= slots)
    aggs = []
    for field in PRIMARY_SLOT_FIELDS:
        aggs.append(F.max(F.when(F.col("seq") == 1, F.col(field))).alias(f"a1_{field}"))
    for slot in range(2, slots + 1):
        for field in OTHER_SLOT_FIELDS:
            aggs.append(F.max(F.when(F.col("seq") == slot, F.col(field))).alias(f"a{slot}_{field}"))
    return rows.groupBy("entity", "sz_application_no").agg(*aggs)


def repayment_account(accounts: DataFrame, variant: str = "upload") -> DataFrame:
    """One bank account per applicant: repayment flag first, then the lowest serial.

    ``upload`` sorts a NULL flag last; ``tape`` treats a NULL flag as 'N' and a
    blank serial as 999999.
    """
    flag = F.upper(F.col("c_use_for_repayment_yn"))
    if variant == "tape":
        flag_key = F.when(F.coalesce(flag, F.lit("N")) == "Y", 1).otherwise(0)
        serial = F.coalesce((F.when(F.trim(F.col("i_srno")) != "", F.trim(F.col("i_srno")))).try_cast("int"),
                            F.lit(999999))
    else:
        flag_key = F.when(flag == "Y", 2).when(flag.isNotNull(), 1).otherwise(0)
        serial = F.coalesce((F.trim(F.col("i_srno"))).try_cast("int"), F.lit(2**31 - 1))
    order = F.struct(flag_key.alias("f"), (-serial.cast("long")).alias("s"), F.col("sz_account_no"))
    payload = F.struct("sz_bank_name", "sz_branch_name", "sz_ifsc", "sz_account_no", "c_use_for_repayment_yn", "i_srno")
    agg = accounts.groupBy("entity", "i_applicant_id").agg(F.max_by(payload, order).alias("_b"))
    return agg.select("entity", "i_applicant_id", "_b.*")


def bank_lookup(parties: DataFrame, accounts: DataFrame, strip_prefix: bool, variant: str = "upload") -> DataFrame:
    """Attach each party's repayment account; the upload strips a leading I or K from the id."""
    acct = repayment_account(accounts, variant).withColumnRenamed("i_applicant_id", "_acct_id")
    key = F.regexp_replace(col("i_applicant_id"), "^[IK]", "") if strip_prefix else col("i_applicant_id")
    return (parties.withColumn("_bank_key", key)
            .join(acct, (F.col("_bank_key") == F.col("_acct_id")) & (parties["entity"] == acct["entity"]), "left")
            .drop(acct["entity"]).drop("_bank_key", "_acct_id"))
