"""The invented turns below stand for no real conversation."""

import hashlib
import re
from itertools import product
from random import Random

import pytest

from loanpool.llm.conversations import repair_report, repaired_turns

ROWS = "conv_id long, turn long, role string, text string"


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        visible = re.findall(r"[^ \t\n\x0b\x0c\r]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Try every sequence of edits with at most two turns inserted at each place."""
    faults, found = faults_of(rows), []
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    edits = [["D"] if f in ("blank", "duplicate") else ["K", "Ruser", "Rassistant", "D"] for f in faults]
    for plan in product(*[[(i, e) for i in inserts for e in options] for options in edits], [(i, "") for i in inserts]):
        cost, audit, kept = 0, "", []
        for (put_in, edit), (role, text), fault in zip(plan, [*rows, ("", "")], [*faults, None]):
            cost += 2 * len(put_in) + {"": 0, "K": 0, "D": 3, "R": 2}[edit[:1]] + (fault == "truncated" and edit != "D")
            audit += "I" * len(put_in) + edit[:1]
            kept += [(r, "") for r in put_in] + ([] if edit in ("", "D") else [(edit[1:] or role, text)])
        if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in kept)):
            found.append((cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()))
    return min(found)


def test_equals_trying_every_edit(spark):
    random = Random(5)
    convs = {n: [(random.choice(["user", "user", "assistant", "assistant", "system", "tool"]), random.choice(["Yes.", "No!", "Then", " \t", "So?\n"]))
                 for _ in range(n % 4)] for n in range(150)}
    rows = [(n, turn, *row) for n, conv in convs.items() for turn, row in enumerate(conv)]
    Random(1).shuffle(rows)
    found = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, ROWS)).collect()}
    assert set(found) == {n for n, conv in convs.items() if conv}
    for n, row in found.items():
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == cheapest(convs[n]), convs[n]
        faults = faults_of(convs[n])
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversation_over_many_batches(spark):
    turns = spark.range(60_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Number ', id, '.') text")
    row = repair_report(turns.where("turn <> 30000")).first()
    assert (row["gaps"], row["illegal"], row["cost"], len(row["audit"])) == (1, 1, 2, 60_000)
    assert row["audit"].count("I") == 1 and row["duplicate"] == row["blank"] == row["truncated"] == 0


def test_odd_rows(spark):
    """Null ids, turns, roles and texts, repeated rows and a further column."""
    rows = [(None, None, None, None, 1), (None, 1, "user", "Hello.", 2), (1, None, "user", "Hi.", 3), (1, 4, "assistant", "Hi.", 4),
            (1, 4, "assistant", "Hi.", 4), (1, 6, "user", "And", 5), (2, 0, "system", None, 6)]
    turns = spark.createDataFrame(rows, ROWS + ", fault int")
    found = {r["conv_id"]: r for r in repair_report(turns).collect()}
    assert [found[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [1, 0, 1, 1, 1, 6, "KKDD"]
    assert [found[None][c] for c in ("gaps", "blank", "illegal", "cost", "audit")] == [0, 1, 1, 5, "DKI"]
    assert found[2]["audit"] == "D" and found[2]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repair_report(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text, fault", [("Good.", None), ("Good. \n", None), ("Good", "truncated"), ("\x0b\x0c", "blank"), ("\xa0", "truncated")])
def test_faults(spark, text, fault):
    rows = repaired_turns(spark.createDataFrame([(1, 0, "user", text)], ROWS)).collect()
    assert rows[0]["fault"] == fault
