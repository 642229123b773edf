"""Jobs for the loans of a sale list: ``job(spark, book_dir)`` with the list beside the book's extracts.

``sale_list`` holds the numbers as the buyer's sheet has them; they are cleaned
first. :mod:`loanpool.jobs` has the same jobs for a list kept elsewhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanpool.jobs import DEFAULT_AS_OF
from loanpool.operators.universe import he_universe
from loanpool.plans import party_tapes, sanction_tape, uploads
from loanpool.plans import upload_bundle as bundle
from loanpool.session import run_folder
from loanpool.sources.book import Book
from loanpool.sources.sale_list import loan_id_list as clean_list
from loanpool.sources.sale_list import read_sale_list, reconcile_sale_list, unsellable_entries
from loanpool.sources.schemas import HOME_EQUITY_ENTITY


def raw_sale_list(spark: SparkSession, book_dir: str) -> DataFrame:
    return read_sale_list(spark, f"{book_dir.rstrip('/')}/sale_list.parquet")


def sale_list(spark: SparkSession, book_dir: str) -> DataFrame:
    return clean_list(raw_sale_list(spark, book_dir))


def _book(spark: SparkSession, book_dir: str) -> Book:
    return Book(spark, book_dir)


def loan_id_list(spark: SparkSession, book_dir: str) -> DataFrame:
    return clean_list(raw_sale_list(spark, book_dir))


def sale_list_reconciliation(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which listed loans can be sold; the entries that can't are written out with their remarks."""
    book, supplied = _book(spark, book_dir), raw_sale_list(spark, book_dir)
    reconciled = reconcile_sale_list(supplied, book.loans, book.applications, he_universe(book.loans), HOME_EQUITY_ENTITY)
    unsellable_entries(supplied, reconciled).write.parquet(out_dir or run_folder(spark, "sale_list_quarantine"))
    return reconciled


def upload_deal(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return uploads.upload_deal(_book(spark, book_dir), sale_list(spark, book_dir), as_of)


def upload_customer(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_customer(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_address(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_address(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_reference(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_reference(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_management(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_management(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_bank(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_bank(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_asset(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_asset(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_disbursal(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_disbursal(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_disbursal_schedule(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_disbursal_schedule(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_installment(spark: SparkSession, book_dir: str) -> DataFrame:
    return uploads.upload_installment(_book(spark, book_dir), sale_list(spark, book_dir))


def sanction_tape_listed(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return sanction_tape.sanction_tape_listed(_book(spark, book_dir), sale_list(spark, book_dir), as_of)


def coapplicant_kyc_tape(spark: SparkSession, book_dir: str) -> DataFrame:
    return party_tapes.coapplicant_kyc_tape(_book(spark, book_dir), sale_list(spark, book_dir))


def upload_bundle(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return bundle.run_upload_bundle(_book(spark, book_dir), raw_sale_list(spark, book_dir), as_of,
                                    run_folder(spark, "upload_bundle"))


def upload_manifest(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None,
                    elsewhere: dict[str, str] | None = None) -> DataFrame:
    """Write the sheets under the buyer's headers, whether or not one fails, and list what was written.

    ``elsewhere`` names the paths of extracts kept outside the book's folder.
    """
    book = Book(spark, book_dir, elsewhere=elsewhere)
    manifest = bundle.write_fitted_bundle(book, raw_sale_list(spark, book_dir), as_of, out_dir or run_folder(spark, "upload_manifest"))
    return manifest.drop("path")


def bundle_audit(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    raw = raw_sale_list(spark, book_dir)
    manifest = bundle.write_upload_bundle(_book(spark, book_dir), raw, as_of, run_folder(spark, "upload_bundle"))
    expected = uploads.sale_list_keys(clean_list(raw)).count()
    return bundle.audit_written_bundle(manifest, expected)
