"""The loan book: the set of extracts one run reads.

A :class:`Book` points at a folder holding one dataset per extract
(``<root>/<name>.parquet`` or ``<root>/<name>``) and reads each with its
declared schema. Reads are lazy; a job that uses three columns of a table gets a
scan of three columns, with its filters pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanpool.sources.schemas import BOOK_SCHEMAS, OPTIONAL_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract is missing a declared column or stores it with another type."""


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds ``path``; a path without a scheme is looked up on the default file system, as in a read."""
    system, found = _file_system(spark, path)
    return bool(system.exists(found))


def is_single_file(spark: SparkSession, path: str) -> bool:
    system, found = _file_system(spark, path)
    return bool(system.exists(found) and system.getFileStatus(found).isFile())


def finished_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """The folders in ``path`` that Spark finished writing, the last in alphabetical order first; none if there is no ``path``."""
    system, found = _file_system(spark, path)
    if system.exists(found):
        for folder in sorted((str(f.getPath()) for f in system.listStatus(found)), reverse=True):
            if path_exists(spark, f"{folder}/_SUCCESS"):
                yield folder


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` when ``found`` lacks or retypes a declared column."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


class Book:
    """Lazy, schema-checked access to the extracts under one folder.

    ``elsewhere`` gives the paths of extracts kept outside the folder. Reading one
    that is not there is an error, also for an optional extract.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 validate: bool = False, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.validate = validate
        self.elsewhere = elsewhere or {}
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str | None:
        if name in self.elsewhere:
            return self.elsewhere[name]
        for candidate in (f"{self.root}/{name}.{self.fmt}", f"{self.root}/{name}"):
            if path_exists(self.spark, candidate):
                return candidate
        return None

    def schema(self, name: str) -> T.StructType:
        if name in BOOK_SCHEMAS:
            return BOOK_SCHEMAS[name]
        return OPTIONAL_SCHEMAS[name]

    def has(self, name: str) -> bool:
        return self.path(name) is not None

    def table(self, name: str) -> DataFrame:
        """The extract ``name`` read with its declared schema."""
        if name not in self._cache:
            path = self.path(name)
            if path is None:
                if name in OPTIONAL_SCHEMAS:
                    self._cache[name] = self.empty(name)
                    return self._cache[name]
                raise FileNotFoundError(f"extract {name!r} not found under {self.root}")
            declared = self.schema(name)
            if self.validate:
                check_schema(name, self.spark.read.format(self.fmt).load(path).schema, declared)
            self._cache[name] = self.spark.read.format(self.fmt).schema(declared).load(path)
        return self._cache[name]

    def empty(self, name: str) -> DataFrame:
        """A typed, zero-row frame for an extract the book does not hold."""
        return self.spark.createDataFrame([], self.schema(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in BOOK_SCHEMAS or name in OPTIONAL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def normalize_columns(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Trim and lower-case column names, then rename the ones ``aliases`` lists.

    Warehouse query results name some columns with blanks ("first disbursement
    date"); an alias maps such a name to the extract's column name.
    """
    aliases = {k.strip().lower(): v for k, v in (aliases or {}).items()}
    names = [c.strip().lower() for c in df.columns]
    return df.toDF(*[aliases.get(n, n) for n in names])
