"""Conversation repair against a plain search for the cheapest edits. All turns are made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from millstream.llm import conversations

FOLLOWS = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
SCHEMA = "conv_id long, turn int, role string, text string, place string, edits string"


def cheapest(turns):
    """Edits of (role, text, fault) turns, by trying ever dearer ones: cost, letters and what is left."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, last, left = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "assistant"):
            return cost, letters, left
        heapq.heappush(heap, (cost + 2, letters + "I", i, FOLLOWS[last], (*left, (FOLLOWS[last], ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, left))
        if fault in ("", "truncated"):
            cost += fault == "truncated"
            heapq.heappush(heap, (cost + 2, letters + "R", i + 1, FOLLOWS[last], (*left, (FOLLOWS[last], text))))
            if role == FOLLOWS[last] or (role == "system" and not last):
                heapq.heappush(heap, (cost, letters + "K", i + 1, role, (*left, (role, text))))


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        core = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "", None, "\t\n", "and so", f"Made up {turn}?", f"Made up {turn}.\x0b "])
            rows.append((conv, turn if turn or conv % 5 else None, role, text, "mine", "mine"))
    return rows + [(None, 3, "user", "Hello.", None, None), (None, 8, "assistant", "Hello.", None, None)]


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_repairs_are_the_cheapest(spark, rows, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report = {r["conv_id"]: r for r in conversations.report_repairs(turns).collect()}
    left = defaultdict(list)
    for r in conversations.repair_conversations(turns).orderBy("conv_id", "place").collect():
        left[r["conv_id"]].append((r["role"], r["text"]))
    plain = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        plain[conv].append((role or "", text or ""))
    assert report.keys() == plain.keys()
    for conv, own in plain.items():
        own = with_faults(own)
        cost, letters, repaired = cheapest(own)
        found = report[conv]
        assert (found["cost"], found["audit"], left[conv]) == (cost, letters, list(repaired))
        assert found["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert found[fault] == sum(f == fault for *_, f in own)
        assert found["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    assert report[None]["gaps"] == 4


def test_repeated_rows_and_an_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi.")] * 3, "conv_id string, turn long, role string, text string")
    found = conversations.report_repairs(turns).first()
    assert (found["conv_id"], found["audit"], found["duplicate"], found["gaps"]) == ("1", "KDDKDD", 4, 0)
    assert conversations.report_repairs(turns.limit(0)).count() == 0
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
