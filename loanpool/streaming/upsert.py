"""A keyed table kept current by a stream: a log of changed rows, merged now and then.

A micro-batch appends only the rows it changed, so its cost depends on what
arrived and not on the size of the table. After every few batches the log is
merged into a new full copy, which bounds what a reader has to combine. Nothing is
ever overwritten: each batch and each merge writes a folder of its own, which
counts once Spark has marked it as complete.

Structured Streaming repeats a batch after a failure with the same number and the
same rows. A batch whose folder is complete is therefore skipped, and one that was
stopped half-way is written again under another name, so no batch is lost or
applied twice. A table belongs to one stream and its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpool.sources.book import finished_folders

# Batches in the log that lead to a merge.
MERGE_EVERY = 16
BATCH = "_batch"


class ChangeLogTable:
    """Full copies under ``root``/merged and, for each of them, the changes since under ``root``/changes.

    Folder names begin with the number of the last batch they hold.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.keys, self.merge_every = spark, root.rstrip("/"), keys, merge_every

    def _merged(self) -> tuple[int, list[str]]:
        """The last batch of the newest full copy (-1 without one) and its folder."""
        folder = next(finished_folders(self.spark, f"{self.root}/merged"), None)
        return (_batch_of(folder), [folder]) if folder else (-1, [])

    def _log(self, since: int) -> dict[int, str]:
        """The folder of each batch since a full copy."""
        return {_batch_of(folder): folder for folder in finished_folders(self.spark, f"{self.root}/changes/{since}")}

    def read(self) -> DataFrame | None:
        """The current rows, None before the first batch."""
        since, merged = self._merged()
        log = list(self._log(since).values())
        return self._last_rows(merged, log).drop(BATCH) if merged or log else None

    def _last_rows(self, merged: list[str], log: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*merged, *log)
        if not log:
            return rows
        others = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), BATCH).alias("_row")).select(*self.keys, "_row.*")

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Add the changed rows of a batch, one for each key, in their new form; a batch that was applied before changes nothing."""
        since, merged = self._merged()
        if batch_id <= since:
            return
        log = self._log(since)
        if batch_id not in log:
            log[batch_id] = self._new_folder(f"changes/{since}", batch_id)
            changed.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(log[batch_id])
        if len(log) >= self.merge_every:
            self._last_rows(merged, list(log.values())).write.parquet(self._new_folder("merged", batch_id))

    def _new_folder(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/{batch_id:012d}-{uuid.uuid4().hex}"


def _batch_of(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1].split("-")[0])
