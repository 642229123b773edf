"""Repayment-history summaries: delinquency, bounces, schedules and strings.

Each summary is one pass over its history table: a single ``groupBy`` on
(entity, loan) of conditional aggregates, rather than one query per window.
Window bounds are date literals, so the scan skips row groups outside them.
Distinct due-date counts collect each loan's bounced dates into a set (at most
a few hundred per loan) instead of separate ``count(distinct)`` aggregates,
which would make Spark expand every row once per window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpool.functions.dates import ReportingDates
from loanpool.functions.fields import lit_date

LOAN_KEY = ["entity", "sz_loan_account_no"]
STRESS_FLAGS = ("SMA", "DBT", "SUB", "LSS")


def _between(c: str, start: dt.date, end: dt.date) -> Column:
    return (F.col(c) >= lit_date(start)) & (F.col(c) <= lit_date(end))


# ---------------------------------------------------------------- monthly status

def dpd_summary(status: DataFrame, dates: ReportingDates) -> DataFrame:
    """Delinquency features per loan at the cutoff (screening form).

    NULL DPD and overdues count as 0. Rows after the cutoff count only for
    ``ever_npa``.
    """
    cutoff = lit_date(dates.cutoff)
    d = F.coalesce(F.col("i_dpd"), F.lit(0))
    zero = F.lit(0).cast("decimal(18,2)")
    on_cutoff = F.col("dt_businessdate") == cutoff
    upto = F.col("dt_businessdate") <= cutoff
    in6 = _between("dt_businessdate", dates.start(6), dates.cutoff)
    in18 = _between("dt_businessdate", dates.start(18), dates.cutoff)
    return status.groupBy(*LOAN_KEY).agg(
        F.max(F.when(on_cutoff, d)).cast("int").alias("dpd_last_month"),
        F.coalesce(F.max(F.when(on_cutoff, F.coalesce(F.col("f_overdue_principal"), zero))), zero)
        .cast("decimal(18,2)").alias("overdue_principal_lm"),
        F.coalesce(F.max(F.when(on_cutoff, F.coalesce(F.col("f_overdue_interest"), zero))), zero)
        .cast("decimal(18,2)").alias("overdue_interest_lm"),
        F.coalesce(F.max(F.when(in6 & (d >= 30), 1)), F.lit(0)).cast("int").alias("ever_30_dpd_6m"),
        F.coalesce(F.max(F.when(in18, d)), F.lit(0)).cast("int").alias("max_dpd_18m"),
        F.coalesce(F.max(F.when(upto, d)), F.lit(0)).cast("int").alias("max_dpd_ever"),
        F.coalesce(F.max(F.when(F.col("npa_flag") == "Y", 1)), F.lit(0)).cast("int").alias("ever_npa"),
        F.coalesce(F.max(F.when(upto & (F.col("npa_flag").isin(*STRESS_FLAGS) | (d >= 90)), 1)), F.lit(0))
        .cast("int").alias("ever_bucket"),
    )


def dpd_summary_report(status: DataFrame, dates: ReportingDates, variant: str = "he",
                       further: Sequence[Column] = ()) -> DataFrame:
    """Delinquency features in the flag-report form: NULL kept, extra windows.

    ``ever`` peaks and NPA are not bounded by the cutoff. In the small-business
    form ``ever_npa`` is NULL when no row is flagged 'Y' or 'N'. ``further``
    aggregates are taken in the same pass.
    """
    cutoff = lit_date(dates.cutoff)
    d = F.col("i_dpd")
    on_cutoff = F.col("dt_businessdate") == cutoff
    upto = F.col("dt_businessdate") <= cutoff
    aggs = [
        F.max(F.when(on_cutoff, d)).cast("int").alias("dpd_last_month"),
        F.max(F.when(on_cutoff, F.col("f_overdue_principal"))).alias("overdue_principal_lm"),
        F.max(F.when(on_cutoff, F.col("f_overdue_interest"))).alias("overdue_interest_lm"),
        F.max(F.when(on_cutoff, F.col("balance_tenure"))).cast("int").alias("balance_tenure_lm"),
        F.max(F.when(on_cutoff, F.col("f_overdue_principal") + F.col("f_future_principal")))
        .cast("decimal(18,2)").alias("pos_lm"),
        F.max(F.when(_between("dt_businessdate", dates.start(6), dates.cutoff), d)).cast("int").alias("max_dpd_6m"),
        F.max(F.when(_between("dt_businessdate", dates.start(12), dates.cutoff), d)).cast("int").alias("max_dpd_12m"),
        F.max(F.when(_between("dt_businessdate", dates.start(18), dates.cutoff), d)).cast("int").alias("max_dpd_18m"),
        F.max(d).cast("int").alias("max_dpd_ever"),
        F.max(F.when(_between("dt_businessdate", dates.start(6), dates.cutoff) & (d >= 30), 1).otherwise(0))
        .cast("int").alias("ever_30_dpd_6m"),
        F.max(F.when(upto & (F.col("npa_flag").isin(*STRESS_FLAGS) | (d >= 90)), 1).otherwise(0))
        .cast("int").alias("ever_bucket"),
    ]
    if variant == "msme":
        aggs.append(F.when(F.max(F.col("npa_flag").isin("Y", "N")),
                           F.max(F.when(F.col("npa_flag") == "Y", 1).otherwise(0))).cast("int").alias("ever_npa"))
    else:
        aggs.append(F.max(F.when(F.col("npa_flag") == "Y", 1).otherwise(0)).cast("int").alias("ever_npa"))
    return status.groupBy(*LOAN_KEY).agg(*aggs, *further)


def month_end_snapshot(status: DataFrame, dates: ReportingDates, live_only: bool = False) -> DataFrame:
    """The snapshot dated exactly at the cutoff, one per loan."""
    rows = status.filter(F.col("dt_businessdate") == lit_date(dates.cutoff))
    if live_only:
        rows = rows.filter(F.upper(F.col("loan_status")).isin("LIVE", "APPROVED"))
    cols = ["i_dpd", "npa_flag", "balance_tenure", "f_overdue_principal", "f_overdue_interest",
            "f_future_principal"]
    snap = rows.groupBy(*LOAN_KEY).agg(F.max_by(F.struct(*cols), F.struct(*cols)).alias("_s"))
    return snap.select(
        *LOAN_KEY, "_s.i_dpd", "_s.npa_flag", "_s.balance_tenure", "_s.f_overdue_principal",
        "_s.f_overdue_interest",
        (F.col("_s.f_overdue_principal") + F.col("_s.f_future_principal")).cast("decimal(18,2)").alias("pos_month_end"),
    )


STATUS_AS_OF_COLUMNS = ["loan_status", "npa_flag", "i_dpd", "balance_tenure", "i_no_of_paid_emi",
                        "total_principal_outstanding"]


def status_as_of(status: DataFrame, dates: ReportingDates | None, columns: list[str] | None = None) -> DataFrame:
    """The latest snapshot on or before the cutoff (no bound when ``dates`` is None)."""
    columns = columns or STATUS_AS_OF_COLUMNS
    rows = status if dates is None else status.filter(F.col("dt_businessdate") <= lit_date(dates.cutoff))
    latest = rows.groupBy(*LOAN_KEY).agg(
        F.max_by(F.struct(F.col("dt_businessdate").alias("snapshot_date"), *columns),
                 F.struct("dt_businessdate", *columns)).alias("_s"))
    return latest.select(*LOAN_KEY, "_s.snapshot_date", *[F.col(f"_s.{c}").alias(c) for c in columns])


def _three_digits(dpd: Column) -> Column:
    """At least three digits; longer numbers stay whole."""
    return F.lpad(dpd.cast("string"), F.greatest(F.lit(3), F.length(dpd.cast("string"))), F.lit("0"))


def dpd_history_string(status: DataFrame, dates: ReportingDates) -> DataFrame:
    """Last twelve months of DPD, oldest first, dash-joined, plus 30+ counts."""
    rows = status.filter(_between("dt_businessdate", dates.start(12), dates.cutoff))
    d = F.col("i_dpd")
    agg = rows.groupBy(*LOAN_KEY).agg(
        F.sort_array(F.collect_list(F.struct("dt_businessdate", F.coalesce(d, F.lit(0)).alias("dpd")))).alias("_h"),
        F.count_if((d >= 30) & (F.col("dt_businessdate") >= lit_date(dates.start(6)))).alias("times_30_plus_l6m"),
        F.count_if(d >= 30).alias("times_30_plus_l12m"),
    )
    return agg.select(*LOAN_KEY,
                      F.array_join(F.transform("_h", lambda x: x["dpd"].cast("string")), "-").alias("dpd_string"),
                      "times_30_plus_l6m", "times_30_plus_l12m")


def customer_npa_loans(status: DataFrame) -> DataFrame:
    """Per (entity, customer, loan): whether the loan was ever flagged 'Y', and
    whether it carries any 'Y' or 'N' flag at all."""
    return status.groupBy("entity", "sz_loan_account_no", "sz_customer_no").agg(
        F.max(F.col("npa_flag") == "Y").alias("_npa"),
        F.max(F.col("npa_flag").isin("Y", "N")).alias("_yn"),
    )


def peak_dpd_reconciled(status: DataFrame, provisions: DataFrame) -> DataFrame:
    """The greater of the monthly and the daily all-time peak DPD, missing as 0."""
    monthly = status.groupBy(*LOAN_KEY).agg(F.max("i_dpd").alias("_m"))
    daily = provisions.groupBy(*LOAN_KEY).agg(F.max("i_dpd").alias("_d"))
    both = monthly.join(daily, LOAN_KEY, "full")
    return both.select(*LOAN_KEY, F.greatest(F.coalesce("_m", F.lit(0)), F.coalesce("_d", F.lit(0)))
                       .cast("int").alias("max_dpd_ever_reconciled"),
                       F.coalesce("_m", F.lit(0)).cast("int").alias("max_dpd_monthly"),
                       F.coalesce("_d", F.lit(0)).cast("int").alias("max_dpd_daily"))


# ---------------------------------------------------------------- presentations

def valid_bounce() -> Column:
    """A same-day bounce that was presented, not technical and not held. NULL fails."""
    return F.coalesce(
        (F.col("bounce_status_same_day") == "BOUNCE") & (F.col("tech_bounce_ind") == 0)
        & (F.col("not_presented_ind") == "PRESENTED") & (F.col("manual_hold_ind") == "NO_HOLD"),
        F.lit(False))


def valid_bounces(presentations: DataFrame, dates: ReportingDates) -> DataFrame:
    return presentations.filter(_between("dt_installmentdue", dates.start(12), dates.cutoff) & valid_bounce())


def bounce_counts(presentations: DataFrame, dates: ReportingDates) -> DataFrame:
    """Distinct due dates with a valid bounce in the last 3, 6 and 12 months.

    Only loans with at least one valid bounce in twelve months appear.
    """
    agg = valid_bounces(presentations, dates).groupBy(*LOAN_KEY).agg(
        F.collect_set("dt_installmentdue").alias("_due"))
    s3, s6 = lit_date(dates.start(3)), lit_date(dates.start(6))
    return agg.select(
        *LOAN_KEY,
        F.size(F.filter("_due", lambda d: d >= s3)).cast("long").alias("bounce_count_l3m"),
        F.size(F.filter("_due", lambda d: d >= s6)).cast("long").alias("bounce_count_l6m"),
        F.size("_due").cast("long").alias("bounce_count_l12m"),
    )


def bounce_grace_counts(presentations: DataFrame, dates: ReportingDates) -> DataFrame:
    """Valid same-day bounces (distinct dates) and raw 3-day, 5-day and same-month
    bounce rows, for the last six months and for months seven to twelve."""
    s6, s12, cutoff = dates.start(6), dates.start(12), dates.cutoff
    rows = presentations.filter(_between("dt_installmentdue", s12, cutoff))
    in_a = F.col("dt_installmentdue") >= lit_date(s6)
    in_b = F.col("dt_installmentdue") < lit_date(s6)
    aggs = []
    for name, window in (("l6m", in_a), ("m7_12", in_b)):
        aggs += [
            F.size(F.collect_set(F.when(window & valid_bounce(), F.col("dt_installmentdue")))).cast("long")
            .alias(f"same_day_{name}"),
            F.count_if(window & (F.col("bounce_status_3_day") == "BOUNCE")).alias(f"three_day_{name}"),
            F.count_if(window & (F.col("bounce_status_5_day") == "BOUNCE")).alias(f"five_day_{name}"),
            F.count_if(window & (F.col("bounce_status_same_month") == "BOUNCE")).alias(f"same_month_{name}"),
        ]
    out = rows.groupBy(*LOAN_KEY).agg(*aggs)
    order = [f"{k}_{w}" for w in ("l6m", "m7_12") for k in ("same_day", "three_day", "five_day", "same_month")]
    return out.select(*LOAN_KEY, *order)


def bounce_history_strings(presentations: DataFrame, dates: ReportingDates, n: int = 12) -> DataFrame:
    """Bounce strings per loan.

    ``bounce_str_12m`` / ``bounce_str_all``: B or C from the 3-day status for rows
    with an instalment number, newest first; the latest ``n`` from ``as_of``
    minus 12 months, and since inception. ``bounce_string``: B or NB from the
    same-day status over the last 12 months, oldest first. None of them applies
    the validity test of the bounce counts.
    """
    from loanpool.functions.dates import add_months
    since = lit_date(add_months(dates.as_of, -12))
    code3 = F.when(F.upper(F.col("bounce_status_3_day")) == "BOUNCE", F.lit("B")).otherwise(F.lit("C"))
    code_same = F.when(F.upper(F.col("bounce_status_same_day")) == "BOUNCE", F.lit("B")).otherwise(F.lit("NB"))
    numbered = F.col("i_installment_no").isNotNull()
    item = F.struct("dt_installmentdue", F.col("i_installment_no").alias("n"))
    agg = presentations.groupBy(*LOAN_KEY).agg(
        F.sort_array(F.collect_list(F.when(numbered, F.struct(item.alias("k"), code3.alias("c")))), asc=False)
        .alias("_all"),
        F.sort_array(F.collect_list(F.when(numbered & (F.col("dt_installmentdue") >= since),
                                           F.struct(item.alias("k"), code3.alias("c")))), asc=False).alias("_recent"),
        F.sort_array(F.collect_list(F.when(_between("dt_installmentdue", dates.start(12), dates.cutoff),
                                           F.struct(item.alias("k"), code_same.alias("c"))))).alias("_same"),
    )
    return agg.select(
        *LOAN_KEY,
        F.nullif(F.array_join(F.transform(F.slice("_recent", 1, n), lambda x: x["c"]), "-"), F.lit(""))
        .alias("bounce_str_12m"),
        F.nullif(F.array_join(F.transform("_all", lambda x: x["c"]), "-"), F.lit("")).alias("bounce_str_all"),
        F.nullif(F.array_join(F.transform("_same", lambda x: x["c"]), "-"), F.lit("")).alias("bounce_string"),
    )


# ---------------------------------------------------------------- schedules and tranches

def schedule_summary(installments: DataFrame, dates: ReportingDates) -> DataFrame:
    """First and last due date, highest instalment number and instalments due by the cutoff."""
    return installments.groupBy(*LOAN_KEY).agg(
        F.min("dt_installmentdue").alias("first_due_date"),
        F.max("dt_installmentdue").alias("last_due_date"),
        F.max("i_installment_no").cast("int").alias("max_installment_no"),
        F.max(F.when(F.col("dt_installmentdue") <= lit_date(dates.cutoff), F.col("i_installment_no")))
        .cast("int").alias("emis_due_by_cutoff"),
    )


def next_due_date(installments: DataFrame, as_of: dt.date) -> DataFrame:
    """The earliest instalment due on or after the run date."""
    rows = installments.filter(F.col("dt_installmentdue") >= lit_date(as_of))
    agg = rows.groupBy(*LOAN_KEY).agg(
        F.min_by(F.struct("dt_installmentdue", "i_installment_no"),
                 F.struct("dt_installmentdue", "i_installment_no")).alias("_n"))
    return agg.select(*LOAN_KEY, F.col("_n.dt_installmentdue").alias("next_due_date"),
                      F.col("_n.i_installment_no").cast("int").alias("next_installment_no"))


def advance_summary(disbursements: DataFrame) -> DataFrame:
    """Total pre-EMI advance and the number of tranches with a positive advance."""
    pre = F.coalesce(F.col("pre_emi_amt"), F.lit(0).cast("decimal(18,2)"))
    return disbursements.groupBy(*LOAN_KEY).agg(
        F.sum(pre).cast("decimal(18,2)").alias("total_advance_amt"),
        F.count_if(pre > 0).alias("no_advance_installments"),
    )


def first_tranche(disbursements: DataFrame) -> DataFrame:
    """Constitution, officer and date of the lowest-numbered tranche, plus the tranche count."""
    agg = disbursements.groupBy(*LOAN_KEY).agg(
        F.min_by(F.struct("constitution", "sz_rm_name", "dt_disb_date"), F.col("i_tranch_srno")).alias("_f"),
        F.count(F.lit(1)).alias("tranche_count"),
    )
    return agg.select(*LOAN_KEY, "_f.constitution", "_f.sz_rm_name",
                      F.col("_f.dt_disb_date").alias("first_disb_date"), "tranche_count")


def tape_status_summary(status: DataFrame, as_of: dt.date, n: int = 12) -> DataFrame:
    """The sanction tape's monthly-status figures per loan, in one pass over the history.

    The latest snapshot's overdue principal (no date bound), the newest ``n``
    DPD values from ``as_of`` minus 12 months (newest first, zero-padded to
    three digits) and the all-time monthly peak DPD.
    """
    from loanpool.functions.dates import add_months
    since = lit_date(add_months(as_of, -12))
    d = F.coalesce(F.col("i_dpd"), F.lit(0))
    agg = status.groupBy(*LOAN_KEY).agg(
        F.max_by(F.col("f_overdue_principal"), F.struct("dt_businessdate", "f_overdue_principal", "i_dpd"))
        .alias("snapshot_overdue_principal"),
        F.slice(F.sort_array(F.collect_list(F.when(F.col("dt_businessdate") >= since,
                                                   F.struct("dt_businessdate", d.alias("dpd")))), asc=False), 1, n)
        .alias("_h"),
        F.max("i_dpd").alias("max_dpd_monthly"),
    )
    strings = F.array_join(F.transform("_h", lambda x: _three_digits(x["dpd"])), "-")
    return agg.select(*LOAN_KEY, "snapshot_overdue_principal",
                      F.when(F.size("_h") > 0, strings).alias("dpd_str_12m"), "max_dpd_monthly")


def party_tape_status_summary(status: DataFrame, dates: ReportingDates) -> DataFrame:
    """The applicant tape's monthly-status figures per loan, in one pass over the history.

    The latest snapshot on or before the cutoff (POS as overdue plus future
    principal, DPD, status, balance tenure, paid instalments), and the last
    twelve months of DPD oldest first with counts of 30+ snapshots.
    """
    cutoff = lit_date(dates.cutoff)
    upto = status.filter(F.col("dt_businessdate") <= cutoff)
    in12 = F.col("dt_businessdate") >= lit_date(dates.start(12))
    d = F.col("i_dpd")
    latest = F.max_by(
        F.struct((F.col("f_overdue_principal") + F.col("f_future_principal")).cast("decimal(18,2)").alias("pos_lsm"),
                 d.alias("dpd_lsm"), F.col("loan_status").alias("loan_status_lsm"),
                 F.col("balance_tenure").alias("balance_tenure_lsm"),
                 F.coalesce(F.col("i_no_of_paid_emi"), F.lit(0)).cast("decimal(18,2)").alias("paid_emi_lsm")),
        F.struct("dt_businessdate", "loan_status", "i_dpd", "balance_tenure", "i_no_of_paid_emi",
                 "f_overdue_principal", "f_future_principal"))
    agg = upto.groupBy(*LOAN_KEY).agg(
        latest.alias("_s"),
        F.sort_array(F.collect_list(F.when(in12, F.struct("dt_businessdate", F.coalesce(d, F.lit(0)).alias("dpd")))))
        .alias("_h"),
        F.count_if(in12 & (d >= 30) & (F.col("dt_businessdate") >= lit_date(dates.start(6)))).alias("times_30_plus_l6m"),
        F.count_if(in12 & (d >= 30)).alias("times_30_plus_l12m"),
    )
    return agg.select(*LOAN_KEY, "_s.*",
                      F.when(F.size("_h") > 0, F.array_join(F.transform("_h", lambda x: x["dpd"].cast("string")), "-"))
                      .alias("dpd_string"), "times_30_plus_l6m", "times_30_plus_l12m")


def dpd_roll_rates(status: DataFrame, dates: ReportingDates) -> DataFrame:
    """Per book and month end, how many loans moved between delay buckets since the month end before.

    A snapshot is paired with the loan's next one by shifting its date, so both
    sides meet in one grouping by loan and month and no join is needed. Repeated
    snapshots count once; a loan without a snapshot at either end makes no move.
    """
    dpd = F.coalesce(F.col("i_dpd"), F.lit(0))
    bucket = (F.when(dpd <= 0, "0").when(dpd < 30, "1-29").when(dpd < 60, "30-59").when(dpd < 90, "60-89").otherwise("90+"))
    seen = status.where(F.col("dt_businessdate") <= lit_date(dates.cutoff)).select(
        *LOAN_KEY, F.col("dt_businessdate").alias("month_end"), bucket.alias("bucket"),
        F.coalesce(F.col("total_principal_outstanding"), F.lit(0)).alias("principal"))
    ends = seen.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("earlier")).withColumn(
        "month_end", F.when(F.col("earlier"), F.last_day(F.date_add("month_end", 1))).otherwise(F.col("month_end")))
    moves = ends.groupBy(*LOAN_KEY, "month_end").agg(
        F.max(F.when(F.col("earlier"), F.col("bucket"))).alias("from_bucket"),
        F.max(F.when(~F.col("earlier"), F.col("bucket"))).alias("to_bucket"),
        F.max(F.when(F.col("earlier"), F.col("principal"))).alias("principal")).where("from_bucket is not null and to_bucket is not null")
    counts = moves.groupBy("entity", "month_end", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal").cast("decimal(18,2)").alias("principal"))
    # A row per book, month and pair of buckets: small, whatever the book holds.
    of_bucket = F.sum("loans").over(Window.partitionBy("entity", "month_end", "from_bucket"))
    return counts.withColumn("roll_pct", (F.col("loans") * 100.0 / of_bucket).cast("double"))


def vintage_delinquency(loans: DataFrame, status: DataFrame, dates: ReportingDates) -> DataFrame:
    """Per disbursement quarter and month on book, how many loans were ever 30 or more days past due by then.

    A loan counts from the first month in which it was late, so the running total
    needs one small row per quarter and month rather than the loans themselves.
    """
    started = loans.where("first_disbursement_date is not null").select(
        *LOAN_KEY, F.trunc("first_disbursement_date", "quarter").alias("vintage"), "first_disbursement_date")
    sizes = started.groupBy("entity", "vintage").agg(F.count(F.lit(1)).alias("vintage_loans"))
    month = lambda c: 12 * F.year(c) + F.month(c)
    seen = (status.where(F.col("dt_businessdate") <= lit_date(dates.cutoff)).select(*LOAN_KEY, "dt_businessdate", "i_dpd")
            .join(started, LOAN_KEY)
            .withColumn("month_on_book", month("dt_businessdate") - month("first_disbursement_date")).where("month_on_book >= 0"))
    monthly = seen.groupBy(*LOAN_KEY, "vintage", "month_on_book").agg(F.max("i_dpd").alias("dpd"))
    first_late = F.min(F.when(F.col("dpd") >= 30, F.col("month_on_book"))).over(Window.partitionBy(*LOAN_KEY))
    counts = monthly.withColumn("first_late", first_late).groupBy("entity", "vintage", "month_on_book").agg(
        F.count(F.lit(1)).alias("observed_loans"), F.count_if(F.col("first_late") == F.col("month_on_book")).alias("newly_late"))
    so_far = F.sum("newly_late").over(Window.partitionBy("entity", "vintage").orderBy("month_on_book"))
    return counts.withColumn("ever_30_loans", so_far).join(sizes, ["entity", "vintage"]).select(
        "entity", "vintage", "month_on_book", "vintage_loans", "observed_loans", "ever_30_loans",
        (F.col("ever_30_loans") * 100.0 / F.col("vintage_loans")).cast("double").alias("ever_30_pct"))
