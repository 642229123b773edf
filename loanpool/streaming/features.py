"""Streaming forms of the status and bounce features.

Monthly status rows and presentation results arrive as files. Each job reads
them with ``readStream`` under the declared schema, keeps per-loan state in a
streaming aggregation (no watermark: a row for any past month, however late,
still counts, and the state is one small row per loan), and adds the loans that
each micro-batch changed to a current table. Every aggregate is a maximum or a
set, so repeated rows and arrival order do not change the result, and the
checkpoint makes a restart resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpool.functions.dates import ReportingDates
from loanpool.functions.fields import lit_date
from loanpool.operators.history import LOAN_KEY, STRESS_FLAGS, valid_bounce
from loanpool.sources.book import is_single_file
from loanpool.sources.schemas import BOOK_SCHEMAS
from loanpool.streaming.upsert import ChangeLogTable

SNAPSHOT_COLUMNS = ["dt_businessdate", "sz_customer_no", "loan_status", "npa_flag", "i_dpd", "balance_tenure",
                    "total_principal_outstanding"]


def read_extract_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """A stream of one extract's files under its declared schema.

    ``path`` is the extract's folder, where new files land; an extract held as
    a single file is streamed from its folder with a filter on its file name.
    """
    reader = spark.readStream.schema(BOOK_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _between(c: str, start, end) -> Column:
    return (F.col(c) >= lit_date(start)) & (F.col(c) <= lit_date(end))


def latest_snapshot_state(status: DataFrame) -> DataFrame:
    """Per loan, the newest snapshot seen so far (a maximum over date-first structs)."""
    newest = F.max(F.struct(*SNAPSHOT_COLUMNS))
    return status.groupBy(*LOAN_KEY).agg(newest.alias("_s")).select(*LOAN_KEY, "_s.*")


def dpd_feature_state(status: DataFrame, dates: ReportingDates) -> DataFrame:
    """Per loan, the delinquency features at the cutoff as maxima (NULL DPD as 0)."""
    d = F.coalesce(F.col("i_dpd"), F.lit(0))
    on_cutoff = F.col("dt_businessdate") == lit_date(dates.cutoff)
    upto = F.col("dt_businessdate") <= lit_date(dates.cutoff)
    return status.groupBy(*LOAN_KEY).agg(
        F.max(F.when(on_cutoff, d)).cast("int").alias("dpd_last_month"),
        F.coalesce(F.max(F.when(_between("dt_businessdate", dates.start(6), dates.cutoff) & (d >= 30), 1)),
                   F.lit(0)).cast("int").alias("ever_30_dpd_6m"),
        F.coalesce(F.max(F.when(_between("dt_businessdate", dates.start(18), dates.cutoff), d)), F.lit(0))
        .cast("int").alias("max_dpd_18m"),
        F.coalesce(F.max(F.when(upto, d)), F.lit(0)).cast("int").alias("max_dpd_ever"),
        F.coalesce(F.max(F.when(F.col("npa_flag") == "Y", 1)), F.lit(0)).cast("int").alias("ever_npa"),
        F.coalesce(F.max(F.when(upto & (F.col("npa_flag").isin(*STRESS_FLAGS) | (d >= 90)), 1)), F.lit(0))
        .cast("int").alias("ever_bucket"),
    )


def bounce_date_state(presentations: DataFrame, dates: ReportingDates) -> DataFrame:
    """Per loan, the set of due dates with a valid bounce in the last twelve months."""
    valid = presentations.filter(valid_bounce() & _between("dt_installmentdue", dates.start(12), dates.cutoff))
    return valid.groupBy(*LOAN_KEY).agg(F.collect_set("dt_installmentdue").alias("bounce_dates"))


def bounce_counts_from_state(state: DataFrame, dates: ReportingDates) -> DataFrame:
    s3, s6 = lit_date(dates.start(3)), lit_date(dates.start(6))
    return state.select(
        *LOAN_KEY,
        F.size(F.filter("bounce_dates", lambda d: d >= s3)).cast("long").alias("bounce_count_l3m"),
        F.size(F.filter("bounce_dates", lambda d: d >= s6)).cast("long").alias("bounce_count_l6m"),
        F.size("bounce_dates").cast("long").alias("bounce_count_l12m"))


def run_upsert_stream(state: DataFrame, table_root: str, checkpoint: str, available_now: bool = True):
    """Start the stream that adds each batch's changed loans to the current table."""
    table = ChangeLogTable(state.sparkSession, table_root, LOAN_KEY)
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current_table(state: DataFrame, out_root: str) -> DataFrame:
    """Run the stream to the end of its input and read the table it keeps."""
    run_upsert_stream(state, f"{out_root}/table", f"{out_root}/checkpoint").awaitTermination()
    current = ChangeLogTable(state.sparkSession, f"{out_root}/table", LOAN_KEY).read()
    return state.sparkSession.createDataFrame([], state.schema) if current is None else current.select(*state.columns)


def status_snapshot_upsert(spark: SparkSession, status_path: str, out_root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the current-status stream to the end of its input and return the current table."""
    return _current_table(latest_snapshot_state(
        read_extract_stream(spark, status_path, "status_monthly", max_files_per_trigger)), out_root)


def streaming_dpd_summary(spark: SparkSession, status_path: str, out_root: str, dates: ReportingDates,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the delinquency-feature stream to the end of its input and return the feature table."""
    return _current_table(dpd_feature_state(
        read_extract_stream(spark, status_path, "status_monthly", max_files_per_trigger), dates), out_root)


def streaming_bounce_counts(spark: SparkSession, presentations_path: str, out_root: str, dates: ReportingDates,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the bounce stream to the end of its input and return per-loan bounce counts."""
    stream = read_extract_stream(spark, presentations_path, "presentations", max_files_per_trigger)
    return bounce_counts_from_state(_current_table(bounce_date_state(stream, dates), out_root), dates)
