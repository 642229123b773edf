"""How loans behaved around each event and month end.

Both measures look back and forth from a date by whole months. They are sliding
frames over a loan's own history sorted by date, so nothing is joined by range and
one shuffle brings a loan's rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.functions.dates import ReportingDates
from loanpool.functions.fields import lit_date
from loanpool.operators.history import LOAN_KEY, valid_bounce

# Delay that counts as fallen behind, and the months after a bounce in which it is looked for.
BEHIND_DPD = 30
OUTCOME_MONTHS = 3


def over_dates(value: str, date: str, start: str, end: str) -> Column:
    """``value``, an aggregate, over the rows of the same loan dated from ``start`` to ``end`` relative to ``date``.

    Shifting by months keeps the day, or takes the last one of a shorter month.
    """
    return F.expr(f"{value} over (partition by {', '.join(LOAN_KEY)} order by {date} range between {start} and {end})")


def rolling_dpd_peaks(status: DataFrame) -> DataFrame:
    """Per loan and snapshot date: the highest delay in the 6, 12 and 18 months up to it, NULL as 0.

    Repeated snapshots give one row, and months without one are left out.
    """
    rows = status.select(*LOAN_KEY, "dt_businessdate", F.coalesce("i_dpd", F.lit(0)).alias("dpd"))
    peaks = {f"peak_{n}m": over_dates("max(dpd)", "dt_businessdate", f"interval '{n}' month preceding", "current row") for n in (6, 12, 18)}
    return rows.withColumns(peaks).groupBy(*LOAN_KEY, "dt_businessdate").agg(*[F.max(c).alias(c) for c in peaks])


def bounce_outcomes(presentations: DataFrame, status: DataFrame, dates: ReportingDates) -> DataFrame:
    """Per loan and bounced due date: the snapshot before it, the peak delay in the three months from it, and whether the loan fell behind.

    Bounces and snapshots are merged into one history per loan, along which the last
    snapshot is carried forward. Re-presentations of a due date count once.
    """
    cutoff, nothing = lit_date(dates.cutoff), F.lit(None)
    snapshot = F.struct(F.col("dt_businessdate").alias("snapshot_date"), F.col("i_dpd").alias("dpd_before"),
                        F.col("total_principal_outstanding").alias("principal_before"))
    seen = status.where(F.col("dt_businessdate") <= cutoff).select(*LOAN_KEY, F.col("dt_businessdate").alias("day"), snapshot.alias("snapshot"))
    bounced = presentations.where(valid_bounce() & (F.col("dt_installmentdue") <= cutoff)).select(
        *LOAN_KEY, F.col("dt_installmentdue").alias("day"), nothing.cast(seen.schema["snapshot"].dataType).alias("snapshot"))
    merged = seen.unionByName(bounced).select(
        *LOAN_KEY, "day", F.col("snapshot").isNull().alias("is_bounce"),
        over_dates("max(snapshot)", "day", "unbounded preceding", "interval '1' day preceding").alias("before"),
        over_dates("max(snapshot.dpd_before)", "day", "current row", f"interval '{OUTCOME_MONTHS}' month following").alias("peak_dpd_after"))
    bounces = merged.where("is_bounce").groupBy(*LOAN_KEY, F.col("day").alias("dt_installmentdue")).agg(
        F.max("before").alias("before"), F.max("peak_dpd_after").alias("peak_dpd_after"))
    fell = (F.col("peak_dpd_after") >= BEHIND_DPD) & (F.coalesce("before.dpd_before", F.lit(0)) < BEHIND_DPD)
    return bounces.select(*LOAN_KEY, "dt_installmentdue", "before.*", "peak_dpd_after", F.coalesce(fell, F.lit(False)).alias("fell_behind"))
