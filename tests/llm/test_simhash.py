import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from loanpool.llm import simhash
from loanpool.operators.components import connected_components


def near_copies(seed: int, families: int, copies: int) -> list[int]:
    """Fingerprints in families whose members differ from one another in few bits."""
    rng, out = random.Random(seed), []
    for _ in range(families):
        family = [rng.getrandbits(64)]
        while len(family) < copies:
            member = rng.choice(family)
            for bit in rng.sample(range(64), rng.randrange(5)):
                member ^= 1 << bit
            family.append(member)
        out += family
    return out


def components(prints: list[int], max_bits: int) -> dict[int, int]:
    """Smallest fingerprint reachable, by comparing all pairs."""
    nodes, root = sorted(set(prints)), {}
    for start in nodes:
        if start not in root:
            waiting = [start]
            while waiting:
                node = waiting.pop()
                if node not in root:
                    root[node] = start
                    waiting += [n for n in nodes if n not in root and (n ^ node).bit_count() <= max_bits]
    return root


def test_trie_walk_finds_all_pairs():
    prints = np.unique(np.array(near_copies(1, 20, 30), dtype=np.uint64))
    left, right = simhash.near_pairs(prints, np.array([0, len(prints)]), 3)
    found = {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())}
    distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert found == {(i, j) for i, j in zip(*np.nonzero(distance <= 3)) if i < j}
    assert len(found) == len(left)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTRIE_ROWS", 20)  # so that crowded sub-tries are cut again
    monkeypatch.setattr(simhash, "WALK_ROWS", 64)
    prints = near_copies(2, 12, 60) + [0, 1, 1 << 63]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.near_links(frame, 3)).collect()}
    groups = lambda pairs: sorted(sorted(n for n, r in pairs.items() if r == root) for root in set(pairs.values()))
    wanted = {signed(n): signed(r) for n, r in components(prints, 3).items()}
    assert groups({n: roots.get(n, n) for n in wanted}) == groups(wanted)


def test_fingerprint_of_shingles():
    text = "One two  three\tFOUR"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four")]
    assert simhash.fingerprint(text, 3) == hashes[0] & hashes[1]  # over half of two is both
    assert simhash.fingerprint("One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_groups_of_odd_rows(odd_docs, no_docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert groups[0] == groups[1] == groups[2] == groups[3] == 0
    assert groups[14] == groups[15] == 14
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, *range(4, 15)] and ids.count(None) == 1
    repeated = odd_docs.where("doc_id = 5").union(odd_docs.where("doc_id = 5"))
    assert simhash.drop_near_duplicates(repeated).count() == 1
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_missing_and_shared_ids_lose_no_group_and_keep_no_copy(spark):
    a, b, c, d = ("one text about ships", "another one on bread", "a third that is on trees", "the last of them on rain")
    rows = [(None, a), (None, a), (5, b), (5, c), (5, c), (3, d), (5, d), (None, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(a, None), (b, 5), (c, 5), (d, 3)])


def test_components_of_a_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = {r["node"]: r["root"] for r in connected_components(chain).collect()}
    assert roots == dict.fromkeys(range(61), 0)


def test_texts_are_shuffled_and_fingerprinted_once(odd_docs):
    plan = simhash.drop_near_duplicates(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
    assert sum("Exchange" in line and "text#" in line for line in plan.splitlines()) <= 1
    assert sum("Scan ExistingRDD" in line and "text#" in line for line in plan.splitlines()) == 1
