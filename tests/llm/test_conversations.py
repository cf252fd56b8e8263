import hashlib
import random
from itertools import product

import pytest

from tessera.llm.conversations import audit_repairs, plan_edits, repair_conversations, row_code

SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        body = text.rstrip(SPACE)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, letters, repaired rows) by trying every edit of every row, with at most three turns put in at a place."""
    results = set()

    def search(i, kept, cost, letters, inserted):
        if cost > 3 * len(rows):
            return
        roles = "".join(r[0] if r else "?" for r, _ in kept)
        body = roles[1:] if roles[:1] == "s" else roles
        if any(r != "ua"[k % 2] for k, r in enumerate(body)):
            return
        if i == len(rows) and (not roles or body and len(body) % 2 == 0):
            results.add((cost, letters, kept))
        if inserted < 3:
            for role in ("user", "assistant"):
                search(i, (*kept, (role, "")), cost + 2, letters + "I", inserted + 1)
        if i < len(rows):
            (role, text), fault = rows[i], marks[i]
            search(i + 1, kept, cost + 3, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                search(i + 1, (*kept, (role, text)), cost + more, letters + "K", 0)
                for new in ("user", "assistant"):
                    search(i + 1, (*kept, (new, text)), cost + 2 + more, letters + "R", 0)

    marks = faults(rows)
    search(0, (), 0, "", 0)
    return min(results)


def audit(rows):
    """The expected audit of one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks = faults([r[1:] for r in rows])
    turns = {r[0] for r in rows} - {None}
    cost, letters, kept = cheapest([r[1:] for r in rows])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(marks.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def audits(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r[0]: tuple(r)[1:] for r in audit_repairs(repair_conversations(table)).collect()}


def test_repairs_equal_brute_force(spark):
    # conversations made up for the test, with every fault in every place
    rng = random.Random(2)
    roles, texts = ("system", "user", "assistant", "tool", ""), ("Yes.", "No! ", "Well", " \n", "", "Really?")
    talks = {i: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles[:3] if i % 2 else roles), rng.choice(texts))
                 for _ in range(rng.randint(1, 5))] for i in range(120)}
    got = audits(spark, [(i, *row) for i, rows in talks.items() for row in rows])
    assert got == {i: audit(rows) for i, rows in talks.items()}


def test_plan_is_cheapest_for_every_sequence_of_roles():
    for roles in product(("system", "user", "assistant", "tool"), repeat=4):
        rows = [(role, f"{i}.") for i, role in enumerate(roles)]
        edits = [e for step in plan_edits(bytearray(row_code(r, None) for r in roles)) for e in step]
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == cheapest(rows)[:2]


def test_repaired_conversation_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, None, None), (1, 2, "user", "Well?"), (None, None, None, None), (None, 3, "user", "Hm."),
            (2, 0, "user", "Ü" * 200_000 + "."), (2, 1, "assistant", "漢字!")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    edits = [tuple(r) for r in repair_conversations(table).orderBy("conv_id").collect()]
    assert [e[5] for e in edits if e[0] == 1] == ["K", "D", "R"]
    assert [(e[6], e[3]) for e in edits if e[0] == 1 and e[5] != "D"] == [("user", "Hi."), ("assistant", "Well?")]
    assert [e[5] for e in edits if e[0] is None] in (["D", "K", "I"], ["D", "D"])
    assert [e[5] for e in edits if e[0] == 2] == ["K", "K"]


@pytest.mark.parametrize("length", [1, 2, 3, 24, 25, 26, 5000])
def test_long_conversation(spark, length):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(length)]
    got = audits(spark, rows)[1]
    assert got[5:7] == ((2, "K" * length + "I") if length % 2 and length > 1 else (2, "KI") if length == 1 else (0, "K" * length))


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")] + [(1, 1, "assistant", "Hello.")] * 3000
    assert audits(spark, rows)[1][:7] == (0, 0, 3000, 0, 3000, 9000, "KK" + "D" * 3000)
    assert audits(spark, []) == {}
