"""Conversation repair against a search through all edits. The transcripts are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from cellcast.llm.conversation_repair import repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def cheapest(rows):
    """All repairs with at most two inserts in a row, by (cost, audit)."""
    best = None

    def go(at, cost, audit, out, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
            best = min(best or (cost, audit, out), (cost, audit, out))
        if inserts < 2:
            for role in ("user", "assistant"):
                go(at, cost + 5, audit + "I", [*out, (role, "")], inserts + 1)
        if at == len(rows):
            return
        role, text = rows[at]
        go(at + 1, cost + 2, audit + "D", out, 0)
        if text.strip() and rows[at] not in rows[:at]:
            more = 0 if text.rstrip()[-1] in ".!?" else 5
            go(at + 1, cost + more, audit + "K", [*out, (role, text)], 0)
            for new in {"user", "assistant"} - {role}:
                go(at + 1, cost + 1 + more, audit + "R", [*out, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best


def made_up(seed, n=40):
    rng = random.Random(seed)
    texts = ["Hi.", "Why?", "So it", "", " \n", "Yes!", "It is.", "No."]
    return {k: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for k in range(n)}


def frame(spark, talks):
    return spark.createDataFrame([(k, t, *row, "x") for k, rows in talks.items() for t, row in enumerate(rows)], SCHEMA)


def check(spark, talks):
    turns = frame(spark, talks).repartition(5).cache()
    repairs = repair_conversations(turns).cache()
    turned = {}
    for r in sorted(repaired_turns(turns, repairs).collect()):
        turned.setdefault(r.conv_id, []).append((r.role, r.text))
    for r in repairs.collect():
        cost, audit, out = cheapest(talks[r.conv_id])
        assert (r.cost, r.audit) == (cost, audit), (talks[r.conv_id], r)
        assert turned.get(r.conv_id, []) == out
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
    assert repairs.count() == len(talks)


def test_equals_search_through_all_edits(spark):
    check(spark, made_up(1))


def test_blocks_do_not_change_the_result(spark):
    talks = made_up(2, 400)
    rows = frame(spark, talks)
    whole = sorted(repair_conversations(rows).collect())
    for size in (1, 2, 3):
        assert sorted(repair_conversations(rows, block_rows=size).collect()) == whole


def test_counts_gaps_nulls_and_missing_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Yes"), (1, 5, "user", " "),
        (2, None, None, None), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id bigint")
    found = {r[0]: tuple(r)[1:8] for r in repair_conversations(turns, ids).collect()}
    assert found == {
        1: (3, 1, 1, 1, 1, 8, "DDDD"),  # the copy comes after "Yes", by role
        2: (0, 1, 0, 0, 0, 2, "D"),
        3: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repair_conversations(turns.limit(0)).collect() == []
    assert repaired_turns(turns, repair_conversations(turns)).where("conv_id = 2").collect() == []
