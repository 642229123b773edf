"""The pool-upload job: every template sheet for a sale list, written in order, then audited.

The eleven sheets are built from the cleaned sale list and written one
delimited dataset each, in template order, followed by the supplied list
itself as the master sheet. The audit reads every written sheet back and
counts rows, distinct and NULL keys and repeated keys on its first column,
against the number of loans on the list, so it checks what was written
rather than what was planned.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpool.operators.quality import bundle_audit
from loanpool.plans.layouts import align_to_template, with_headers
from loanpool.plans.uploads import TEMPLATE_HEADERS, UPLOAD_SHEETS, sale_list_keys, sheet_builders, upload_sheets
from loanpool.sources.book import Book
from loanpool.sources.sale_list import loan_id_list
from loanpool.sources.sinks import read_sheet, write_bundle, write_sheet

MASTER_SHEET = "Master"


def write_upload_bundle(book: Book, raw_list: DataFrame, as_of: dt.date, out_dir: str) -> DataFrame:
    """Write the eleven sheets and the master list under ``out_dir``; returns the manifest."""
    ids = loan_id_list(raw_list)
    sheets = upload_sheets(book, ids, as_of)
    ordered = [(title, sheets[key], layout, order) for title, key, layout, order in UPLOAD_SHEETS]
    ordered.append((MASTER_SHEET, raw_list, None))
    return write_bundle(ordered, out_dir)


def audit_written_bundle(manifest: DataFrame, expected_loans: int | None) -> DataFrame:
    """Per written sheet, read back: rows, distinct keys, NULL and repeated keys, and the list size."""
    spark = manifest.sparkSession
    entries = manifest.orderBy("sheet_position").collect()
    sheets = {r.sheet_name: read_sheet(spark, r.path) for r in entries}
    keys = {name: df.columns[0] for name, df in sheets.items()}
    return bundle_audit(sheets, keys, expected_loans)


def run_upload_bundle(book: Book, raw_list: DataFrame, as_of: dt.date, out_dir: str) -> DataFrame:
    """Write the bundle and return its manifest with each sheet's audit figures."""
    manifest = write_upload_bundle(book, raw_list, as_of, out_dir)
    expected = sale_list_keys(loan_id_list(raw_list)).count()
    audit = audit_written_bundle(manifest, expected)
    return (manifest.join(audit.drop("sheet_name"), "sheet_position", "left")
            .withColumn("matches_list", F.when(F.col("sheet_name") == MASTER_SHEET, F.lit(None).cast("boolean"))
                        .otherwise(F.col("distinct_keys") == F.col("expected_rows")))
            .orderBy("sheet_position"))


MANIFEST = ("sheet_no int, sheet string, status string, error string, row_count bigint, template_columns int, path string")


def write_fitted_bundle(book: Book, raw_list: DataFrame, as_of: dt.date, out_dir: str,
                        templates: dict[str, list[str]] = TEMPLATE_HEADERS) -> DataFrame:
    """Write every sheet under its template's headers, going on after a sheet that fails; returns the manifest.

    A failed sheet is written with headers only and listed with its error. Rows are
    counted in the written files.
    """
    spark = raw_list.sparkSession
    builders = sheet_builders(book, loan_id_list(raw_list), as_of)
    entries = []
    for number, (_, key, layout, order) in enumerate(UPLOAD_SHEETS, start=1):
        path, headers = f"{out_dir.rstrip('/')}/{number:02d}_{key}", templates[key]
        try:
            rows = builders[key]()
            write_sheet(align_to_template(with_headers(rows.orderBy(*order) if order else rows, layout), headers), path)
            entries.append((number, key, "written", None, read_sheet(spark, path).count(), len(headers), path))
        except (PySparkException, Py4JJavaError) as error:
            path += "_headers"
            write_sheet(align_to_template(spark.range(0), headers), path)
            entries.append((number, key, "failed", str(error).partition("\n")[0], 0, len(headers), path))
    number = len(UPLOAD_SHEETS) + 1
    path = f"{out_dir.rstrip('/')}/{number:02d}_master"
    write_sheet(raw_list, path)
    entries.append((number, "master", "copied", None, read_sheet(spark, path).count(), None, path))
    return spark.createDataFrame(entries, MANIFEST)
