"""Fixed output layouts: ordered columns with display headers and provenance.

A layout is an ordered list of :class:`Field`. Each field has the exact header
the buyer's template shows, a snake_case name used inside DataFrames (headers
hold dots, stray blanks and names that differ only in case, which Parquet
rejects), and how its value arises:

- ``sourced``: a column taken as it is from the joined inputs;
- ``derived``: an expression over the joined inputs;
- ``constant``: the same value on every row;
- ``empty``: a placeholder the template keeps but nothing fills.

A sourced or derived field whose input columns the book does not carry comes
out NULL and is reported as ``unavailable``. Rendering a layout is one
``select``, so the whole tape stays a single projection over the joined plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    header: str
    name: str
    kind: str
    source: str | None = None
    build: Callable[[], Column] | None = None
    needs: tuple[str, ...] = field(default_factory=tuple)
    value: object = None
    dtype: str = "string"


def take(header: str, name: str, source: str | None = None, dtype: str | None = None) -> Field:
    """A column selected as it is (``source`` defaults to ``name``)."""
    return Field(header, name, "sourced", source=source or name, dtype=dtype or "string")


def derive(header: str, name: str, build: Callable[[], Column], needs: Sequence[str] = (),
           dtype: str = "string") -> Field:
    """A computed column; ``needs`` lists the input columns it reads."""
    return Field(header, name, "derived", build=build, needs=tuple(needs), dtype=dtype)


def const(header: str, name: str, value: object, dtype: str = "string") -> Field:
    return Field(header, name, "constant", value=value, dtype=dtype)


def blank(header: str, name: str, dtype: str = "string") -> Field:
    return Field(header, name, "empty", dtype=dtype)


def field_available(f: Field, columns: Sequence[str]) -> bool:
    """Whether the book carries what the field reads (a derived field needs at least one input)."""
    have = set(columns)
    if f.kind == "sourced":
        return f.source in have
    if f.kind == "derived":
        return not f.needs or any(n in have for n in f.needs)
    return True


def field_column(f: Field, columns: Sequence[str]) -> Column:
    if not field_available(f, columns) or f.kind == "empty":
        return F.lit(None).cast(f.dtype).alias(f.name)
    if f.kind == "sourced":
        return F.col(f.source).alias(f.name)
    if f.kind == "derived":
        return f.build().alias(f.name)
    return F.lit(f.value).cast(f.dtype).alias(f.name)


def render(df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """The layout's columns, in order, under their snake_case names.

    A derived field with some of its inputs absent is computed with those
    inputs as NULL, as the warehouse would give for an empty column.
    """
    columns = df.columns
    have = set(columns)
    absent = sorted({n for f in layout if f.kind == "derived" and field_available(f, columns)
                     for n in f.needs if n not in have})
    padded = df.withColumns({n: F.lit(None) for n in absent}) if absent else df
    return padded.select(*[field_column(f, columns) for f in layout])


def with_headers(df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Rename a rendered frame to the template's display headers (for delimited sinks)."""
    return df.toDF(*[f.header for f in layout])


def provenance_rows(layout: Sequence[Field], columns: Sequence[str]) -> list[tuple[int, str, str, str]]:
    """(position, name, header, provenance) for each field of a layout."""
    rows = []
    for i, f in enumerate(layout, start=1):
        if f.kind in ("sourced", "derived") and not field_available(f, columns):
            kind = "unavailable"
        elif f.kind == "derived":
            kind = "derived"
        elif f.kind in ("constant", "empty"):
            kind = "constant"
        else:
            kind = "sourced"
        rows.append((i, f.name, f.header, kind))
    return rows


def column_provenance(rendered: DataFrame, layout: Sequence[Field], input_columns: Sequence[str]) -> DataFrame:
    """Per tape column: provenance (sourced, derived, constant or unavailable) and fill count.

    Fill counts come from one aggregation over the rendered tape; the layout
    metadata is a small frame with one row per column, joined on the name.
    """
    spark = rendered.sparkSession
    meta = spark.createDataFrame(provenance_rows(layout, input_columns),
                                 "position int, column_name string, header string, provenance string")
    counts = rendered.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count(F.col(f"`{f.name}`")).alias(f.name) for f in layout])
    fills = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("long").alias("filled"))
        for f in layout]))).withColumnRenamed("_rows", "rows")
    return (meta.join(fills, "column_name", "left")
            .select("position", "column_name", "header", "provenance", F.col("rows").cast("long"),
                    F.col("filled").cast("long"),
                    F.round(F.try_divide(F.col("filled") * 100.0, F.col("rows")), 1).alias("fill_pct"))
            .orderBy("position"))


def align_to_template(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Reorder ``df`` to a template's headers in one projection.

    A header matches a column of the same name, else one whose trimmed,
    lower-cased name is equal; an unmatched header becomes an empty text
    column and columns the template lacks are dropped.
    """
    exact = {name: i for i, name in reversed(list(enumerate(df.columns)))}
    folded = {name.strip().lower(): i for name, i in reversed(exact.items())}
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # headers may hold dots or differ only in case
    places = [exact.get(h, folded.get(h.strip().lower())) for h in headers]
    return numbered.select(*[(F.lit(None).cast("string") if i is None else F.col(f"c{i}")).alias(h)
                             for h, i in zip(headers, places)])
