"""Release the party tapes to the buyer, holding back every loan with a gap in a required column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpool.functions.text import strip_ws
from loanpool.plans.layouts import Field
from loanpool.plans.tape_quality import PARTY_REQUIRED
from loanpool.sources.sinks import sheet_writer, write_split_by_pool

LOAN = ["pool_type", "account_number"]


def release_report(tapes: Mapping[str, DataFrame]) -> DataFrame:
    """Per pool and loan of the applicant tape: its rows in each tape, the required columns with a gap in any of them, and whether it is released."""
    blank = lambda c: F.coalesce(strip_ws(F.col(c).cast("string")), F.lit("")) == ""
    rows = None
    for name, tape in tapes.items():
        part = tape.select(*LOAN, F.lit(name).alias("tape"), *[blank(c).alias(f"_{c}") for c in PARTY_REQUIRED])
        rows = part if rows is None else rows.unionByName(part)
    loans = rows.groupBy(*LOAN).agg(*[F.count_if(F.col("tape") == name).alias(f"{name}_rows") for name in tapes],
                                    *[F.max(f"_{c}").alias(f"_{c}") for c in PARTY_REQUIRED])
    missing = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in sorted(PARTY_REQUIRED)]))
    return loans.where("applicant_rows > 0").select(*LOAN, *[f"{name}_rows" for name in tapes], missing.alias("missing"), (F.size(missing) == 0).alias("released"))


def release_tapes(tapes: Mapping[str, tuple[DataFrame, Sequence[Field]]], out_dir: str) -> DataFrame:
    """Write every tape row once, under ``released`` (one output per pool and tape) or ``held_back``, and return the report.

    A gap in one party's row holds back the whole loan. Rows held back carry the loan's missing columns.
    """
    written = {}
    for name, (tape, _) in tapes.items():
        tape.write.parquet(f"{out_dir}/rows/{name}")
        written[name] = tape.sparkSession.read.parquet(f"{out_dir}/rows/{name}")
    release_report(written).write.parquet(f"{out_dir}/report")
    report = next(iter(written.values())).sparkSession.read.parquet(f"{out_dir}/report")
    verdict = report.select(*[F.col(c).alias(f"_{c}") for c in (*LOAN, "missing", "released")])
    same_loan = F.col("pool_type").eqNullSafe(F.col("_pool_type")) & F.col("account_number").eqNullSafe(F.col("_account_number"))
    for name, (_, layout) in tapes.items():
        judged = written[name].join(verdict, same_loan)
        write_split_by_pool(judged.where("_released").select(*written[name].columns), layout, f"{out_dir}/released", name, order=["account_number"])
        sheet_writer(judged.where("not _released").select(*written[name].columns, F.array_join("_missing", ", ").alias("missing"))).csv(f"{out_dir}/held_back/{name}")
    return report
