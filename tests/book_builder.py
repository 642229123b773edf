"""Build a small loan book from hand-written rows and write it as Parquet extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from loanpool.sources.schemas import BOOK_SCHEMAS


def _value(field: T.StructField, value):
    if value is None:
        return None
    if isinstance(field.dataType, T.DecimalType):
        return Decimal(str(value))
    if isinstance(field.dataType, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def write_book(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every extract (empty when no rows are given) under ``folder``; returns the folder."""
    for name, schema in BOOK_SCHEMAS.items():
        data = [tuple(_value(f, r.get(f.name)) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
