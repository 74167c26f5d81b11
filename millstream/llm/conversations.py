"""Repair the turns of conversations with the cheapest edits.

A sound conversation has at most one system turn at its start, then pairs of a user's and an assistant's turn; an
empty one is sound too. Turns can be kept, given to the user or the assistant, deleted or inserted. Blank turns and
repeated ones have to go, and a turn that breaks off costs extra if it stays. Among repairs of one cost, the one whose
edits come first in the alphabet is taken (see `EDITS`).

Turns are dealt by conversation and sorted, and a task streams over them with the cheapest way to each state of the
conversation (nothing yet, system, user, assistant). Four bytes a turn say where each way came from. They leave the
task in blocks, are followed back from the last block to the first, and meet the turns again in the same order. So a
conversation of any length takes little memory, and its texts are shuffled once.

Turns are taken by turn (nulls first), then role, then a hash of the text. Null roles and texts count as empty, and
turns without a conversation's id are a conversation of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millstream.llm.tables import written

#: Deleting, inserting, keeping and giving a turn another role: letters and costs.
EDITS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: What a turn that breaks off costs if it stays.
TRUNCATED = 1
#: Turns whose edits travel as one row.
BLOCK = 1 << 16

_SPACE = " \t\n\x0b\x0c\r"
#: States by the role of the last turn, the initials that lead to them, and what follows each but a system turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_INITIALS, _NAMES = "-sua", ("", "system", "user", "assistant")
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
#: Inserted turns that make each state a sound end.
_ENDING = (0, 2, 1, 0)
_ORDER = ("turn", "role", "digest")


def described(turns: DataFrame) -> DataFrame:
    """Each turn without its text: conv_id, turn, role, digest (a hash of the text) and its first fault, if any."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    core = F.btrim(text, F.lit(_SPACE))
    own = turns.select(
        "conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("digest"),
        (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("cut"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("cut"), "truncated")
    return own.select("conv_id", "turn", "role", "digest", fault.alias("fault"))


def in_order(turns: DataFrame, *more: Column) -> DataFrame:
    """Deal turns by conversation, each in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *(F.asc_nulls_first(name) for name in _ORDER), *more)


@lru_cache(None)
def advance(ways: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """Take one more turn: the ways to each state, what all of them cost more, and where each came from.

    A way is its cost above the cheapest one's and its place in the alphabet among the others, or None. Ways that have
    taken as many turns differ in a letter that both have, so later edits never change their order.
    """
    best: list = [None] * 4
    for state, way in enumerate(ways):
        if way is None:
            continue
        at, cost = state, way[0]
        for inserted in range(3):
            options = [("D", at)]
            if fault not in ("blank", "duplicate"):
                options += [("R", _FOLLOWS[at])]
                options += [("K", to) for to in {_FOLLOWS[at], _SYSTEM if at == _START else _FOLLOWS[at]} if initial == _INITIALS[to]]
            for letter, to in options:
                more = EDITS[letter] + (TRUNCATED if fault == "truncated" and letter != "D" else 0)
                found = (cost + more, way[1], "I" * inserted + letter, state)
                if best[to] is None or found < best[to]:
                    best[to] = found
            at, cost = _FOLLOWS[at], cost + EDITS["I"]
    least = min(way[0] for way in best if way)
    ranked = sorted(way[1:] for way in best if way)
    links = bytes(way[3] | len(way[2]) - 1 << 2 | "DKR".index(way[2][-1]) << 4 if way else 0 for way in best)
    return tuple(way and (way[0] - least, ranked.index(way[1:])) for way in best), least, links


def find_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of described turns: rows (conv_id, block, turn, role, digest, state, edits, cost, illegal).

    A block has the edits of so many turns in a row, from the one described by turn, role and digest on, and the state
    before it. The last block of a conversation also has what all edits cost, and how many turns don't follow the one before them.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, block int, turn {turns.schema['turn'].dataType.simpleString()}, role string, digest binary"

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, block, links, first = None, -1, bytearray(), ()

        def close(last: bool) -> None:
            end = min((way[0] + EDITS["I"] * _ENDING[i], way[1], i) for i, way in enumerate(ways) if way) if last else (0, 0, -1)
            done.append((*first, bytes(links), end[2], cost + end[0] if last else None, illegal if last else None))
            links.clear()

        for batch in batches:
            for conv, turn, role, digest, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if block < 0 or conv != current:
                    if block >= 0:
                        close(True)
                    current, block, before = conv, 0, ""
                    ways, cost, illegal = ((0, 0), None, None, None), 0, 0
                    first = (conv, block, turn, role, digest)
                elif len(links) == 4 * BLOCK:
                    close(False)
                    block += 1
                    first = (conv, block, turn, role, digest)
                initial = role[:1]
                illegal += before != "" and before + initial not in ("su", "ua", "au")
                before = initial or "-"
                ways, more, step = advance(ways, initial, fault)
                cost += more
                links += step
            if len(done) > 1_000:
                yield table(done, ways_schema)
                done.clear()
        if block >= 0:
            close(True)
            yield table(done, ways_schema)

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = -1
        for batch in batches:
            rows = []
            for *first, links, end, cost, illegal in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                state = end if end >= 0 else state
                edits = ["I" * _ENDING[end]] if end >= 0 else []
                for at in range(len(links) - 4, -1, -4):
                    link = links[at + state]
                    edits.append("I" * (link >> 2 & 3) + "DKR"[link >> 4])
                    state = link & 3
                rows.append((*first, state, "".join(reversed(edits)), cost, illegal))
            yield table(rows, edits_schema)

    ways_schema = StructType.fromDDL(schema + ", links binary, state int, cost long, illegal long")
    edits_schema = StructType.fromDDL(schema + ", state int, edits string, cost long, illegal long")
    ways = in_order(turns.select("conv_id", "turn", "role", "digest", "fault")).mapInArrow(forward, ways_schema)
    return ways.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")).mapInArrow(backward, edits_schema)


def table(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    """Rows as an Arrow batch of these columns."""
    fields = to_arrow_schema(schema)
    columns = zip(*rows, strict=True) if rows else ([] for _ in fields)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, fields, strict=True)], schema=fields)


def repair_conversations(turns: DataFrame, edits: DataFrame | None = None) -> DataFrame:
    """The turns of all repaired conversations: rows (conv_id, place, turn, role, text, edit).

    turns has conv_id, turn, role and text; edits, what `find_edits` gives for them. A conversation's rows stand in one partition in order, with
    places from 1. Inserted turns have no turn number and an empty text. Conversations without turns left have no rows.
    """
    edits = find_edits(described(turns)) if edits is None else edits
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    own = turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    both = own.unionByName(edits.select("conv_id", "turn", "role", "digest", "state", "edits"), allowMissingColumns=True)
    types = {field.name: field.dataType.simpleString() for field in turns.schema}
    schema = StructType.fromDDL(f"conv_id {types['conv_id']}, place long, turn {types['turn']}, role string, text string, edit string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, at, state, place = None, "", 0, -1, 0
        rows: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, place
            while waiting[at : at + 1] == "I":
                at, state, place = at + 1, _FOLLOWS[state], place + 1
                rows.append((current, place, None, _NAMES[state], "", "I"))

        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "state", "edits"))
            for conv, turn, role, text, begin, more in zip(*columns, strict=True):
                if more is not None:  # the edits of the turns that follow, ahead of them
                    if state < 0 or conv != current:
                        insert()
                        current, waiting, at, state, place = conv, "", 0, begin, 0
                    waiting, at = waiting[at:] + more, 0
                    continue
                insert()
                edit, at = waiting[at], at + 1
                if edit == "D":
                    continue
                state = _SYSTEM if edit == "K" and role[0] == "s" else _FOLLOWS[state]
                place += 1
                rows.append((conv, place, turn, role if edit == "K" else _NAMES[state], text, edit))
            yield table(rows, schema)
            rows.clear()
        insert()
        yield table(rows, schema)

    return in_order(both, F.col("edits").isNull()).mapInArrow(apply, schema)


def report_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest edits, and a hash of what they leave of it.

    gaps counts missing turn numbers; blank, duplicate and truncated, turns by their first fault; illegal, turns that may not
    follow the one before them. audit has the letters of all edits, and repaired_sha256 is of the lines role:text.
    """
    described_turns = written(described(turns), "described-turns")
    edits = written(find_edits(described_turns), "edits")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    letters = F.transform(F.sort_array(F.collect_list(F.struct("block", "edits"))), lambda part: part["edits"])
    audits = edits.groupBy("conv_id").agg(F.max("illegal").alias("illegal"), F.max("cost").alias("cost"), F.array_join(letters, "").alias("audit"))
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {key}, repaired_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            rows = []
            for conv, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 1:
                    if found:
                        rows.append((current, found.hexdigest()))
                    current, found = conv, hashlib.sha256()
                found.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield table(rows, schema)
        if found:
            yield table([(current, found.hexdigest())], schema)

    hashes = repair_conversations(turns, edits).select("conv_id", "place", "role", "text").mapInArrow(digest, schema)
    found = described_turns.groupBy("conv_id").agg(gaps, *faults)
    for other in (audits, hashes):
        other = other.withColumnRenamed("conv_id", "_id")
        found = found.join(other, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)))
