"""The sanction tape's quality report: fill, format, range, enum and cross-field checks.

Each check is bound to the first tape column whose display header contains a
given text, so the report follows the layout rather than fixed positions; a
check whose column is absent is skipped. All checks share one reading of the tape:
each row is turned into a row per check, and these are counted in one aggregation.
Failures come first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions.fields import lit_date
from loanpool.functions.text import strip_ws
from loanpool.operators.quality import DECIMAL_PATTERN, GENDER_CODES, PAN_PATTERN, SANCTION_DATE_FLOOR
from loanpool.plans.layouts import Field, field_available

# Enum sets of the tape's flag columns.
YES_NO_VALUES = ("Yes", "No", "YES", "NO", "Y", "N")
Y_N_VALUES = ("Y", "N")
CONSTRUCTION_VALUES = ("Y", "N", "YES", "NO")
# Six-digit postcode, and B/C bounce codes joined by dashes.
PINCODE_PATTERN = r"^[0-9]{6}$"
BOUNCE_STRING_PATTERN = r"^[BC](-[BC])*$"


@dataclass(frozen=True)
class Check:
    """A test of every row: ``bad`` tells a failing one, NULL counting as passed.

    ``number`` gives the range shown and ``text`` the bad values, each of which is
    counted; with ``counts_all``, good values are counted too. The check passes if a
    share of at least ``good_share`` and at least ``good_rows`` rows pass.
    """

    column_number: int
    column_name: str
    name: str
    bad: Column
    number: Column | None = None
    text: Column | None = None
    counts_all: bool = False
    good_share: float = 1.0
    good_rows: int = 0
    not_applicable: bool = False


def _num(f: Field) -> Column:
    text = strip_ws(F.col(f.name).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _text(f: Field) -> Column:
    return F.trim(F.col(f.name).cast("string"))


def fill_checks(layout: Sequence[Field], columns: Sequence[str], input_columns: Sequence[str]) -> list[Check]:
    """A column must be filled at least once, unless the book has no source for it."""
    return [Check(i, f.header, "Fill Rate", F.col(f.name).isNull(), good_share=0.0, good_rows=1,
                  not_applicable=f.kind == "empty" or not field_available(f, input_columns))
            for i, f in enumerate(layout, start=1) if f.name in columns]


def value_checks(layout: Sequence[Field], columns: Sequence[str], as_of: dt.date) -> list[Check]:
    """Formats, ranges, allowed values and comparisons, each for the column whose header contains a text."""
    checks: list[Check] = []

    def find(text: str) -> Field | None:
        return next((f for f in layout if text in f.header.lower() and f.name in columns), None)

    def add(texts: str | tuple[str, ...], column_number: int, name: str, bad: Callable[..., Column], **shown) -> None:
        """Add a check of the columns found by ``texts``; it is left out if one is missing."""
        found = [find(t) for t in ((texts,) if isinstance(texts, str) else texts)]
        if all(found):
            checks.append(Check(column_number, found[0].header, name, bad(*found),
                                **{k: v(*found) if callable(v) else v for k, v in shown.items()}))

    for text, number, name, low, high in (
            ("originated cibil", 106, "CIBIL Range (300-900)", 300, 900), ("current cibil", 107, "CIBIL Range (300-900)", 300, 900),
            ("current roi", 81, "ROI Range (1-40%)", 1, 40), ("current ltv", 91, "Current LTV Range (0-150%)", 0, 150),
            ("time of original sanction", 92, "Sanction LTV Range (0-100%)", 0, 100),
            ("financial applicant age", 127, "Age Range (18-80 yrs)", 18, 80)):
        add(text, number, name, lambda f, low=low, high=high: ~_num(f).between(low, high), number=_num)
    add("foir", 128, "FOIR Range (0-1)", lambda f: (_num(f) <= 0) | (_num(f) > 1), number=_num)
    for text, number, name in (("sanctioned amount", 76, "Sanction Amount > 0"), ("annual income", 129, "Annual Income > 0"),
                               ("collateral  value", 98, "Collateral Value > 0"), ("current emi", 89, "Current EMI > 0")):
        add(text, number, name, lambda f: _num(f) <= 0, number=_num)
    for text, number, name in (("principal o/s", 82, "Principal O/s >= 0"), ("max ever dpd", 126, "Max DPD >= 0"),
                               ("overdue amt", 83, "Overdue Amt >= 0")):
        add(text, number, name, lambda f: _num(f) < 0, number=_num)
    add(("disbursed amount", "sanctioned amount"), 77, "Disbursed <= Sanctioned (+5%)", lambda d, s: _num(d) > _num(s) * 1.05)
    add(("balance tenure", "sanctioned tenure"), 79, "Balance <= Sanctioned Tenure", lambda b, t: _num(b) > _num(t))
    add(("first disbursement", "last disbursement"), 72, "First Disb <= Last Disb",
        lambda first, last: F.col(first.name).cast("date") > F.col(last.name).cast("date"))
    day = lambda f: F.col(f.name).cast("string").try_cast("date")
    add("sanctioned date", 71, "Sanction Date (2010-today)", lambda f: ~day(f).between(lit_date(SANCTION_DATE_FLOOR), lit_date(as_of)), text=_text)
    for text, number, name, pattern in (
            ("bounce dpd string for last 12", 123, "Bounce String Format (B/C pattern)", BOUNCE_STRING_PATTERN),
            ("gross bounce string", 124, "Bounce String Format (B/C pattern)", BOUNCE_STRING_PATTERN),
            ("zip code", 18, "Pincode Format (6 digits)", PINCODE_PATTERN),
            ("pincode of property", 103, "Property Pincode Format (6 digits)", PINCODE_PATTERN)):
        add(text, number, name, lambda f, pattern=pattern: ~_text(f).rlike(pattern), text=_text)
    for i, f in enumerate(layout, start=1):
        if "pan" in f.header.lower() and "number" in f.header.lower() and f.name in columns:
            pan = strip_ws(F.col(f.name).cast("string"))
            checks.append(Check(i, f.header, "PAN Format (XXXXX9999X)", ~pan.rlike(PAN_PATTERN), text=pan))
    upper = lambda f: F.upper(_text(f))
    for text, number, name, allowed, shown in (
            ("gender for primary", 7, "Gender Enum (M/F/O)", GENDER_CODES, upper),
            ("fully disbursed", 74, "Fully Disbursed (Yes/No)", YES_NO_VALUES, _text),
            ("restructured flag", 115, "Restructured Flag (Yes/No)", YES_NO_VALUES, _text),
            ("loan became npa", 119, "NPA Flag (Y/N)", YES_NO_VALUES, _text),
            ("pdd status complete", 108, "PDD Complete (Y/N)", Y_N_VALUES, _text),
            ("under construction", 96, "Under Construction (Y/N)", CONSTRUCTION_VALUES, upper)):
        add(text, number, name, lambda f, allowed=allowed, shown=shown: ~shown(f).isin(*allowed), text=shown, counts_all=True)
    add("pmay flag", 111, "PMAY Flag = 'N' (all HE)", lambda f: ~_text(f).eqNullSafe(F.lit("N")), text=_text)
    add("customer name (primary", 6, "Primary Applicant Name not null", lambda f: F.col(f.name).isNull())
    add("cersai id", 131, "CERSAI ID fill rate (>=85%)", lambda f: F.col(f.name).isNull(), good_share=0.85)
    add("gross bounce string", 124, "Bounce String (inception) coverage (>=80%)", lambda f: F.col(f.name).isNull(), good_share=0.80)
    return checks


def tape_profile(tape: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Row counts per check and counted value in one reading of the tape, in which each row becomes a row per check.

    Counts and extremes are all sums, minima or maxima, so profiles of several tapes
    can be stacked and merged with :func:`merge_profiles`.
    """
    cells = []
    for i, check in enumerate(checks):
        bad = F.coalesce(check.bad, F.lit(False))
        number = F.lit(None) if check.number is None else check.number
        value = F.lit(None) if check.text is None else check.text if check.counts_all else F.when(bad, check.text)
        cells += [F.lit(i), bad, number.cast("double"), value.cast("string")]
    seen = tape.select(F.stack(F.lit(len(checks)), *cells).alias("check_id", "bad", "number", "value"))
    return seen.groupBy("check_id", "value").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("bad").alias("bad_rows"), F.min("number").alias("lowest"), F.max("number").alias("highest"))


def merge_profiles(profile: DataFrame, *further: Column, keys: Sequence[str] = ("check_id", "value")) -> DataFrame:
    """One row per ``keys`` from stacked profiles."""
    return profile.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("row_count", "bad_rows")],
                                      F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), *further)


def value_counts(profile: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """A row for each value that the checks of allowed values met, with its number of rows and whether it is allowed."""
    listed = profile.sparkSession.createDataFrame(
        [(i, c.column_number, c.name) for i, c in enumerate(checks) if c.counts_all], "check_id int, column_number int, check_name string")
    return merge_profiles(profile.where("value is not null")).join(F.broadcast(listed), "check_id").select(
        "column_number", "check_name", "value", "row_count", (F.col("bad_rows") == 0).alias("allowed"))


def tape_quality_report(tape: DataFrame, layout: Sequence[Field], as_of: dt.date,
                        input_columns: Sequence[str] | None = None) -> DataFrame:
    """Every check's result (PASS or FAIL) with details, failures first.

    ``tape`` is a rendered tape (snake_case columns) and ``layout`` its layout;
    ``input_columns`` are the joined inputs it was rendered from, used to treat
    columns the book cannot fill as not applicable in the fill-rate check. The tape
    is read once for all checks and once more, in one column, for repeated loans, so
    pass a written tape rather than the plan that builds it.
    """
    checks = fill_checks(layout, tape.columns, input_columns or tape.columns) + value_checks(layout, tape.columns, as_of)
    profile = tape_profile(tape, checks)
    loan = next((f for f in layout if "loan no" in f.header.lower() and f.name in tape.columns), None)
    if loan:
        number = F.col(loan.name)
        distinct = F.countDistinct(number) + F.coalesce(F.max(number.isNull()).cast("long"), F.lit(0))
        repeats = tape.agg(F.count(F.lit(1)).alias("row_count"), (F.count(F.lit(1)) - distinct).alias("bad_rows")).withColumn("check_id", F.lit(len(checks)))
        profile = profile.unionByName(repeats, allowMissingColumns=True)
        checks = [*checks, Check(2, loan.header, "No Duplicates", F.lit(False))]
    return profile_report(profile, checks)


def profile_report(profile: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The verdict on each of ``checks`` from a profile taken with them."""
    known = profile.sparkSession.createDataFrame(
        [(i, c.column_number, c.column_name, c.name, c.good_share, c.good_rows, c.not_applicable) for i, c in enumerate(checks)],
        "check_id int, column_number int, column_name string, check_name string, good_share double, good_rows int, not_applicable boolean")
    # The least bad value of each of three parts: up to three examples, however many bad values there are.
    part = F.when(F.col("bad_rows") > 0, F.pmod(F.crc32(F.col("value").cast("binary")), F.lit(3)))
    examples = [F.min(F.when(part == k, F.col("value"))).alias(f"example_{k}") for k in range(3)]
    found = known.join(merge_profiles(profile, *examples, keys=["check_id"]), "check_id", "left").fillna(0, ["row_count", "bad_rows"])
    good, is_fill = F.col("row_count") - F.col("bad_rows"), F.col("check_name") == "Fill Rate"
    passed = F.col("not_applicable") | ((good >= F.floor(F.col("row_count") * F.col("good_share"))) & (good >= F.col("good_rows")))
    examples = F.concat_ws(", ", "example_0", "example_1", "example_2")
    detail = F.concat(
        F.when(F.col("not_applicable"), "N/A (no source) - ").otherwise(""),
        F.when(is_fill, F.format_string("%d of %d rows filled", good, "row_count"))
        .otherwise(F.format_string("%d of %d rows fail", "bad_rows", "row_count")),
        F.when(F.col("lowest").isNotNull(), F.format_string(", values from %s to %s", F.round("lowest", 4).cast("string"), F.round("highest", 4).cast("string"))).otherwise(""),
        F.when(examples != "", F.concat(F.lit(", such as "), examples)).otherwise(""))
    judged = found.select("column_number", "column_name", "check_name", F.when(passed, "PASS").otherwise("FAIL").alias("status"), detail.alias("detail"))
    # The report holds one row per check (a few hundred at most), so one ordered window is cheap.
    order = Window.orderBy(F.when(F.col("status") == "FAIL", 0).otherwise(1), "column_number", "check_name", "detail")
    return judged.select(F.row_number().over(order).cast("int").alias("check_number"), "*").orderBy("check_number")


def bulk_tape_checks(tape: DataFrame) -> DataFrame:
    """Eight release checks of the whole-book tape, each with the number of rows that fail it."""
    loan, principal, rate, foir = (F.col(c) for c in ("sz_loan_account_no", "principal_outstanding", "current_roi", "foir"))
    distinct = F.countDistinct(loan) + F.coalesce(F.max(loan.isNull()).cast("long"), F.lit(0))
    failing = {
        "loan_no_missing": F.count_if(loan.isNull()),
        "name_missing": F.count_if(F.col("a1_name").isNull()),
        "principal_missing": F.count_if(principal.isNull()),
        "rate_missing": F.count_if(rate.isNull()),
        "loan_no_repeated": F.count(F.lit(1)) - distinct,
        "principal_negative": F.count_if(principal < 0),
        "rate_out_of_range": F.count_if(~rate.between(1, 40)),
        "foir_out_of_range": F.count_if(~foir.between(0, 1)),
    }
    counts = tape.agg(*[count.cast("long").alias(name) for name, count in failing.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failing_rows"), (F.col(name) == 0).alias("passes"))
        for name in failing])))


# Columns a party tape must fill, and the names their counts of blanks have.
PARTY_REQUIRED = {"account_number": "blank_account_number", "customer_id": "blank_customer_id",
                  "name_of_customer": "blank_name", "pan": "blank_pan", "mobile_number": "blank_mobile"}


def party_tape_checks(tapes: dict[str, DataFrame]) -> DataFrame:
    """Per pool and tape, rows, distinct loans, repeats and blanks; a pool without rows has a row of zeros."""
    spark = next(iter(tapes.values())).sparkSession
    rows = None
    for name, tape in tapes.items():
        part = tape.select("pool_type", F.lit(name).alias("tape"), *[F.col(c).cast("string") for c in PARTY_REQUIRED])
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("pool_type", "tape").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("account_number").alias("distinct_loans"),
        *[F.count_if(F.coalesce(strip_ws(c), F.lit("")) == "").alias(blank) for c, blank in PARTY_REQUIRED.items()])
    every = spark.createDataFrame([(pool, tape) for pool in ("HFLA", "MSME") for tape in tapes], "pool_type string, tape string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return every.join(counts, ["pool_type", "tape"], "left").select(
        "pool_type", "tape", count("row_count").alias("row_count"), count("distinct_loans").alias("distinct_loans"),
        (count("row_count") - count("distinct_loans")).alias("repeated_rows"), *[count(b).alias(b) for b in PARTY_REQUIRED.values()])
