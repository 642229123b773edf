"""Write a tokenised corpus to compressed files and read it back.

Documents are sorted by id over all tasks, and each task packs its run of
documents into segments of range-coded blocks (see :mod:`loanpool.llm.range_coder`).
A segment is one row of a Parquet dataset, so any storage that Spark writes to will
do, a lost task is simply run again, and files are read in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanpool.llm.bpe import SHORT_WORD_BYTES, WORD
from loanpool.llm.range_coder import BLOCK_IDS, compress, decompress

SEGMENT_IDS = 512 * BLOCK_IDS
CACHED_WORDS = 300_000

# Spark runs a task on every core, so the library is not to start threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SEGMENT = "part int, before long, doc_ids array<long>, lengths array<int>, n_ids long, data binary"


class LibraryEncoder:
    """The tokenizers library, asked once per distinct word rather than once per text.

    A text that holds a special token, or a character newer than the interpreter's
    tables, goes to the library as a whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self._ask([text])[0]
        words = WORD.findall(text)
        if new := [w for w in set(words) if w not in self.known]:
            if not all(w.isascii() or w.strip().isprintable() for w in new):
                return self._ask([text])[0]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            self.known.update(zip(new, self._ask(new)))
        ids = list(chain.from_iterable(map(self.known.__getitem__, words)))
        for word in new:
            if len(word) > SHORT_WORD_BYTES:
                del self.known[word]
        return ids

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> LibraryEncoder:
    return LibraryEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Null texts count as empty, null ids come first, and repeated ids follow each
    other. ``path`` must not exist yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, doc_ids, ids = TaskContext.get().partitionId(), 0, [], []
        schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("data", pa.binary())])

        def segment() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "doc_ids": doc_ids, "lengths": [len(i) for i in ids],
                "n_ids": len(joined), "data": compress(joined)}], schema=schema)

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                ids.append(np.array([*_encoder(shared.value).encode(text.as_py() or ""), end_id], dtype=np.int32))
                waiting += len(ids[-1])
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    before, waiting, doc_ids, ids = before + waiting, 0, [], []
        if ids:
            yield segment()

    docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(pack, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(SEGMENT).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ends = np.cumsum(row["lengths"])
            ids = decompress(row["data"])
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["before"] + ends - row["lengths"], pa.int64()),
                pa.array([own.tobytes() for own in np.split(ids, ends[:-1])], pa.binary())], names=["part", "doc_id", "start", "ids"])

    # One row for each task that wrote, whatever the corpus holds: small enough to send everywhere.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    docs = files.select("part", "before", "doc_ids", "lengths", "data").mapInArrow(unpack, "part int, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")
