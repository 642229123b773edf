"""Party-level rules on small made-up rows: legal constitution, party slots and KYC ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanpool.functions import fields
from loanpool.operators.parties import applicant_pivot, rank_applicants

# (constitution code, organisation name, residency) -> code; made-up organisations.
CONSTITUTION_CASES = [
    (("fir", "Alpha Traders", None), "PART"),
    (("HNUF", None, None), "HUF"),
    ((None, "Sharma huf", None), "HUF"),
    (("SELF EMP NON PROF", None, None), "RESI"),
    ((None, "Beta Works", "Indian"), "RESI"),
    ((None, "Beta Works", "indian"), "PROP"),
    (("LLP", None, None), "LLP"),
    ((None, "Gamma Ventures LLP", None), "LLP"),
    (("PSU", None, None), "PUBL"),
    (("SPR", None, None), "PROP"),
    (("TST", None, None), "TRST"),
    ((None, "Delta Sosiety", None), "SOCT"),
    ((None, "Gram Samiti", None), "AOP"),
    ((None, "Epsilon Trust", None), "TRST"),
    (("PRL", None, None), "PVTL"),
    ((None, "Zeta Pvt Ltd", None), "PVTL"),
    ((None, "Eta Limited", None), "PUBL"),
    ((None, "Theta Stores", "nri"), "NRI"),
    ((None, None, None), "PROP"),
]


def test_legal_constitution_follows_the_ordered_rules(spark):
    df = spark.createDataFrame([c for c, _ in CONSTITUTION_CASES], "code string, org string, resi string")
    got = [r[0] for r in df.select(fields.legal_constitution("code", "org", "resi")).collect()]
    assert got == [want for _, want in CONSTITUTION_CASES]


@pytest.fixture(scope="module")
def ten_parties(spark):
    # One made-up application with a borrower whose id sorts last and nine other parties.
    rows = [("E", "A1", "9", "BORROWER", "Borrower Person")]
    rows += [("E", "A1", str(i), "COBORROWER" if i % 2 else "GUARANTOR", f"Party {i}") for i in range(0, 9)]
    cols = "entity string, sz_application_no string, i_applicant_id string, sz_appl_type_code string, " \
           "person_name string"
    df = spark.createDataFrame(rows, cols)
    for c in ("sz_org_name", "c_gender", "c_incm_consid", "sz_salary_typ", "sz_primary_occupation", "sz_id2",
              "sz_panno", "sz_cibil_score", "sz_relation_to_main_applicant"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("dt_birth_date", F.lit(None).cast("date"))


def test_borrower_takes_slot_one_and_the_tenth_party_is_left_out(ten_parties):
    ranks = {r.i_applicant_id: r.seq for r in rank_applicants(ten_parties).collect()}
    assert ranks["9"] == 1 and ranks["0"] == 2 and ranks["8"] == 10
    row = applicant_pivot(ten_parties).collect()[0]
    assert row.a1_name == "Borrower Person"
    assert [row[f"a{k}_name"] for k in range(2, 10)] == [f"Party {i}" for i in range(0, 8)]
    assert "a10_name" not in row.asDict()


def test_kyc_ids_join_with_a_spaced_bar(spark):
    df = spark.createDataFrame([("ABCDE1234F", "1111", None, "DL9"), (None, "2222", "V1", None),
                                (None, None, None, None)], "pan string, a string, v string, d string")
    cols = [F.col(c) for c in ("pan", "a", "v", "d")]
    got = [tuple(r) for r in df.select(fields.kyc_id_type(*cols), F.trim(fields.kyc_id_list(*cols))).collect()]
    assert got == [("PAN", "ABCDE1234F | 1111 | DL9"), ("AADHAAR", "| 2222 | V1"), (None, "")]


def test_totals_of_a_large_customer_reach_every_row(spark):
    from loanpool.operators.customer import join_totals, share_of
    # Made-up rows: customer C0 holds half the rows and the NULL customer a fifth.
    rows = [("E", f"L{i}", "C0" if i % 2 == 0 else (None if i % 5 == 1 else f"C{i % 7 + 1}")) for i in range(400)]
    df = spark.createDataFrame(rows, "entity string, loan string, customer string").withColumn("_share", share_of("loan"))
    out = join_totals(df, df, ["entity", "customer"], [F.count(F.lit(1)).alias("_n")], {"n": F.sum("_n")}).collect()
    assert sorted(r.loan for r in out) == sorted(r[1] for r in rows)
    assert all(r.n == sum(1 for x in rows if x[2] == r.customer) for r in out)


def test_missing_keys_are_spread_and_match_nothing(spark):
    from loanpool.functions.text import spread_missing
    df = spark.createDataFrame([("A", "1"), (None, "2"), (" ", "3"), (None, "4")], "k string, by string")
    keys = [r[0] for r in df.select(spread_missing("k", "by")).collect()]
    assert keys[0] == "A" and len(set(keys)) == 4
