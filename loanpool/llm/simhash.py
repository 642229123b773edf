"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by walking pairs of nodes of a binary trie together:
the differing bits on the way down add up, and a pair is left as soon as they
exceed the bound. To spread the walk over tasks, the trie is cut by blocks of
bits: of ``max_bits + 1`` blocks, two near fingerprints agree in at least one, so
each block's value names an independent sub-trie. A sub-trie with too many
fingerprints for one task is cut again by blocks of its remaining bits, which
holds for any concentration of near copies and loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpool.llm.batches import map_slices
from loanpool.operators.components import connected_components
from loanpool.session import shared_folder

HASH_SEED = 42
ALL_BITS = (1 << 64) - 1

# Sub-tries above this many fingerprints are cut again. Fingerprints are distinct, so
# a sub-trie with 11 or fewer free bits never is.
SUBTRIE_ROWS = 2_048
# Fingerprints walked at once in a task.
WALK_ROWS = 8_192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; a text without words has fingerprint 0.

    Words are split at ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle. A bit is set if it is set in more than half
    of the shingles' hashes, repeated shingles counting each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # unpacked bits take 64 bytes a shingle
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits held as a signed long) of each whole text, and the ``carried`` columns, longs too."""

    def compute(rows: dict[str, list]) -> dict[str, list]:
        prints = np.array([fingerprint(t, shingle_words) for t in rows.pop("text")], dtype=np.uint64)
        return rows | {"fingerprint": prints.view(np.int64)}

    schema = ", ".join(f"`{name}` long" for name in ("doc_id", "fingerprint", *carried))
    return map_slices(docs.select("doc_id", "text", *carried), compute, schema)


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of ``prints`` differing in at most ``max_bits`` bits.

    Within a sub-trie every fingerprint is linked to the smallest one it reaches,
    rather than to all its neighbours, so a group of n near copies gives about n
    links. Connected components over the links are those over all pairs.
    """
    cuts = {0: bit_blocks(0, max_bits + 1)}
    rows = _cut(prints.select("fingerprint").distinct(), F.lit(0), cuts)
    found = []
    while True:
        crowded = (rows.groupBy("mask", "value").count().where(F.col("count") > SUBTRIE_ROWS)
                   .select("mask", "value").checkpoint())
        if crowded.isEmpty():
            found.append(_walk_subtries(rows, max_bits))
            break
        found.append(_walk_subtries(rows.join(crowded, ["mask", "value"], "left_anti"), max_bits))
        cuts = {m: bit_blocks(m, max_bits + 1) for masks in cuts.values() for m in masks}
        rows = _cut(rows.join(crowded, ["mask", "value"], "left_semi"), F.col("mask"), cuts).checkpoint()
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, null only where
    every reachable document lacks an id. Repeated rows come back repeated. Texts
    that are null or hold no word have fingerprint 0 and link like any other.
    """
    shared_folder(docs.sparkSession)
    return _grouped(fingerprints(docs, shingle_words).checkpoint(), max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with the ``component_id`` and the ``root``, a fingerprint, of each row's group."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows without an id are compared too, and stay only where their whole group has
    none. Rows are told apart by 128 bits of hashes of their id and text, so whatever
    the ids, the texts are shuffled once and their fingerprints computed once.
    """
    shared_folder(docs.sparkSession)
    keys = ["row_hash", "row_check"]
    while {*keys} & {*docs.columns}:
        keys = [f"{key}_" for key in keys]
    marked = docs.select("*", *(F.xxhash64(F.lit(i), "doc_id", "text").alias(key) for i, key in enumerate(keys)))
    kept = (_grouped(fingerprints(marked, shingle_words, keys).checkpoint(), max_bits)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(F.struct("fingerprint", *keys)).alias("row")).select("row.*"))
    # A merge join leaves the rows dealt and sorted by their keys, as dropping repeated rows needs them.
    return marked.join(kept.select(keys).hint("merge"), keys, "left_semi").dropDuplicates(keys).select(docs.columns)


def bit_blocks(mask: int, n: int) -> list[int]:
    """``mask`` extended by each of ``n`` blocks that its free bits are split into."""
    free = [i for i in range(64) if not mask >> i & 1]
    blocks = [free[len(free) * k // n:len(free) * (k + 1) // n] for k in range(n)]
    return [mask | sum(1 << i for i in block) for block in blocks]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cut(rows: DataFrame, mask: Column, cuts: dict[int, list[int]]) -> DataFrame:
    """A row for each fingerprint and sub-trie: the bits that name the sub-trie and their value."""
    masks = F.create_map(*[x for m, into in cuts.items()
                           for x in (F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(i)).cast("long") for i in into]))])
    return (rows.select("fingerprint", F.explode(masks[mask.cast("long")]).alias("mask"))
            .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))).distinct())


def _walk_subtries(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links within every sub-trie; each sub-trie's rows are in one task, in order."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
            if sum(w.shape[1] for w in waiting) < WALK_ROWS:
                continue
            rows_in = np.concatenate(waiting, axis=1)
            last = np.flatnonzero((rows_in[:2] != rows_in[:2, -1:]).any(axis=0))  # the last sub-trie may go on
            cut = last[-1] + 1 if len(last) else 0
            yield from links_of(rows_in[:, :cut])
            waiting = [rows_in[:, cut:]]
        if waiting:
            yield from links_of(np.concatenate(waiting, axis=1))

    def links_of(rows_in: np.ndarray) -> Iterator[pa.RecordBatch]:
        start, n = 0, rows_in.shape[1]
        first_of = np.flatnonzero(np.r_[True, (rows_in[:2, 1:] != rows_in[:2, :-1]).any(axis=0)]) if n else np.array([], int)
        while start < n:  # whole sub-tries, about WALK_ROWS fingerprints at once
            stop = first_of[np.searchsorted(first_of, start + WALK_ROWS, "right") - 1] if n - start > WALK_ROWS else n
            bounds = first_of[(first_of >= start) & (first_of < stop)] - start
            prints = rows_in[2, start:stop]
            node, root = star_links(prints.view(np.uint64), np.r_[bounds, stop - start], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(prints[node]), pa.array(prints[root])], names=["a", "b"])
            start = stop

    # Unsigned order, which the walk needs, is signed order with the top bit flipped.
    unsigned = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)).cast("long"))
    return (rows.select("mask", "value", "fingerprint").repartition("mask", "value")
            .sortWithinPartitions("mask", "value", unsigned).mapInArrow(walk, "a long, b long"))


def star_links(prints: np.ndarray, bounds: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For several sorted runs of fingerprints, each linked fingerprint and the first one of its run that it reaches."""
    left, right = near_pairs(prints, bounds, max_bits)
    label = np.arange(len(prints))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    node = np.flatnonzero(label != np.arange(len(prints)))
    return node, label[node]


def near_pairs(prints: np.ndarray, bounds: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a run that differ in at most ``max_bits`` bits.

    A trie node is a range of the sorted fingerprints. All pairs of nodes of one
    depth are advanced together; a pair ends when it exceeds the bound or when both
    nodes hold one fingerprint, whose remaining bits are then compared at once.
    """
    low, high = bounds[:-1], bounds[1:]
    some = high - low > 1
    pairs = np.stack([low[some], high[some], low[some], high[some], np.zeros(some.sum(), int)])  # a, b as ranges; differing bits
    found: list[np.ndarray] = []
    for bit in range(63, -1, -1):
        if not pairs.shape[1]:
            break
        ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)).astype(np.int64) & 1)]
        a0, a2, b0, b2, bits = pairs
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])  # where the bit turns to 1
        same = a0 == b0
        pairs = np.concatenate([
            np.stack([a0, a1, b0, b1, bits]), np.stack([a1, a2, b1, b2, bits]),
            np.stack([a0, a1, b1, b2, bits + 1]), np.stack([a1, a2, b0, b1, bits + 1])[:, ~same]], axis=1)
        a0, a2, b0, b2, bits = pairs
        alone = (a2 - a0 == 1) & (b2 - b0 == 1)
        pairs = pairs[:, (a2 > a0) & (b2 > b0) & (bits <= max_bits) & ~(alone & (a0 == b0))]
        alone = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        ends, pairs = pairs[:, alone], pairs[:, ~alone]
        near = np.bitwise_count(prints[ends[0]] ^ prints[ends[2]]) <= max_bits
        found.append(ends[::2, near][:2])
    out = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    return out[0], out[1]
