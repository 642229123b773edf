"""Writers for screening files, per-pool tapes and upload bundles.

Every writer takes the output folder as an argument, writes with Spark (one
file set per output, each executor writing its own partitions), and returns
what it wrote so a caller can read it back. Delimited outputs carry the
template's display headers; NULL is written as empty text, as the buyers'
templates expect. A writer never replaces an existing output: the target
must not exist yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from loanpool.plans.layouts import Field, with_headers

# File names of the pools on the party tapes.
POOL_LABELS = {"HFLA": "he", "MSME": "msme"}


def sheet_writer(df: DataFrame) -> DataFrameWriter:
    """Delimited text with headers; values keep their blanks, NULL becomes empty."""
    return df.write.mode("errorifexists").options(
        header=True, nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_sheet(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with its column names as headers."""
    sheet_writer(df).option("sep", sep).csv(path)


def run_stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def write_screening_csv(screened: DataFrame, out_dir: str, segment: str, run_id: str | None = None,
                        sep: str = ",") -> str:
    """Write every screened loan, passed or not, under a run-stamped name; returns the path.

    Column names are upper-cased as the screening file has them.
    """
    path = f"{out_dir.rstrip('/')}/{segment}_screening_{run_id or run_stamp()}"
    write_sheet(screened.toDF(*[c.upper() for c in screened.columns]), path, sep)
    return path


def write_split_by_pool(tape: DataFrame, layout: Sequence[Field], out_dir: str, name: str,
                        pool_col: str = "pool_type", order: Sequence[str] = ()) -> dict[str, str]:
    """Write one delimited output per pool (``he``, ``msme``) with display headers.

    The pool is a partition column of a single write, so every pool's rows are
    written by the tasks that hold them and no pool is gathered in one place.
    Rows are range-sorted by pool and then ``order`` first. Returns the folder
    of each pool's output.
    """
    label = F.coalesce(F.create_map(*[x for k, v in POOL_LABELS.items() for x in (F.lit(k), F.lit(v))])
                       [F.col(pool_col)], F.lower(F.col(pool_col)))
    ordered = tape.orderBy(pool_col, *order)
    headed = with_headers(ordered, layout).withColumn("_pool", label)
    path = f"{out_dir.rstrip('/')}/{name}"
    sheet_writer(headed).partitionBy("_pool").csv(path)
    return {pool: f"{path}/_pool={pool}" for pool in POOL_LABELS.values()}


def write_bundle(sheets: Sequence[tuple], out_dir: str) -> DataFrame:
    """Write an ordered set of named sheets, one delimited dataset each, and return a manifest.

    Each sheet is ``(name, frame, layout)`` or ``(name, frame, layout, order)``,
    where ``order`` lists the columns the rows are sorted by (loan number, then
    the child sequence); the sort is a distributed range sort, so the files of a
    sheet read back in order. A sheet with no rows still gets its header. A
    sheet passed without a layout (the copied master list) keeps its own names.
    The manifest lists position, sheet name and path, in template order.
    """
    spark: SparkSession = sheets[0][1].sparkSession
    rows = []
    for i, sheet in enumerate(sheets, start=1):
        name, df, layout = sheet[:3]
        order = sheet[3] if len(sheet) > 3 else ()
        if order:
            df = df.orderBy(*order)
        path = f"{out_dir.rstrip('/')}/{i:02d}_{name.replace(' ', '_').replace('/', '_')}"
        write_sheet(with_headers(df, layout) if layout is not None else df, path)
        rows.append((i, name, path))
    return spark.createDataFrame(rows, "sheet_position int, sheet_name string, path string")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a written sheet back as text columns under its display headers."""
    return spark.read.option("header", True).option("enforceSchema", False).option("multiLine", True).csv(path)
