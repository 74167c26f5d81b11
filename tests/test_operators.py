"""Operators against brute-force versions on small, deliberately awkward rows."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window, functions as F

from millstream.functions.time import DAY_US
from millstream.operators.ranking import number_within, top_changes

BASE = 1_704_067_200_000_000  # 2024-01-01 00:00:00 UTC in microseconds
HOUR = 3_600_000_000


def at(us):
    return None if us is None else datetime.fromtimestamp(us / 1e6, tz=timezone.utc)


def brute_nearest(probes, readings):
    """For each probe (key, t): the best in-band reading by (gap, time, val NULL first)."""
    out = []
    for key, t in probes:
        if key is None or t is None:
            out.append(None)
            continue
        day = t // DAY_US
        lo, hi = (day - 1) * DAY_US, (day + 1) * DAY_US
        cands = [(abs(t - rt), rt, v) for k, v, rt in readings if k == key and rt is not None and lo <= rt <= hi]
        if not cands:
            out.append(None)
            continue
        cands.sort(key=lambda c: (c[0], c[1], c[2] is not None, float("inf") if c[2] != c[2] else (c[2] or 0)))
        out.append(cands[0])
    return out


def random_case(seed, n_probes=60, n_readings=200):
    rnd = random.Random(seed)
    keys = [1, 2, 3, None]
    # Times cluster on a few days, land on midnights and repeat, so bands,
    # ties and empty buckets all occur.
    def t():
        choice = rnd.random()
        if choice < 0.1:
            return None
        if choice < 0.25:
            return BASE + rnd.randint(0, 6) * DAY_US
        return BASE + rnd.randint(0, 6 * DAY_US // HOUR) * HOUR + rnd.choice([0, 0, 1, 59_999_999])
    vals = [1.0, 2.0, None, float("nan"), -3.5]
    probes = [(rnd.choice(keys), t()) for _ in range(n_probes)]
    readings = [(rnd.choice(keys), rnd.choice(vals), t()) for _ in range(n_readings)]
    readings += readings[:10]
    return probes, readings


def frames(spark, probes, readings):
    p = spark.createDataFrame(
        [(i, k, at(t)) for i, (k, t) in enumerate(probes)], "pid int, product int, time timestamp"
    )
    r = spark.createDataFrame([(k, v, at(t)) for k, v, t in readings], "id int, val float, time timestamp")
    return p, r


def collected(df):
    rows = df.select("pid", "gap_us", F.unix_micros("match_time").alias("mt"), "match_value").collect()
    return {r.pid: r for r in rows}


def same(expected, row):
    if expected is None:
        return row.mt is None and row.gap_us is None and row.match_value is None
    gap, t, v = expected
    same_v = (v is None and row.match_value is None) or (v != v and row.match_value != row.match_value) or v == row.match_value
    return row.gap_us == gap and row.mt == t and same_v


def brute_lag(rows):
    """rid -> diff: production minus the previous row's, per product, by (time, production) NULLs first."""

    def order(row):
        _, t, _, v = row
        nan = v is not None and v != v
        return (t is not None, t or 0, v is not None, nan, 0 if (v is None or nan) else v)

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    out = {}
    for members in groups.values():
        members.sort(key=order)
        for pos, row in enumerate(members):
            prev = members[pos - 1][3] if pos else None
            out[row[0]] = None if pos == 0 or prev is None or row[3] is None else row[3] - prev
    return out


def test_number_within_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, x int, i int").repartition(7)
    order = [F.col("x").asc(), F.col("i").asc()]
    got = {r.i: r.seq for r in number_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.i: r.n for r in df.select("i", F.row_number().over(w).alias("n")).collect()}
    assert got == want
    sized = number_within(df, ["g"], order, size="rows", ties=False).collect()
    assert {r.i: r.seq for r in sized} == want
    assert {(r.g, r.rows) for r in sized} == {(g, sum(row[0] == g for row in rows)) for g in ("a", "b", None)}


def test_top_changes_plan_limits_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, 1.0, datetime(2024, 1, 1), 1.0)], "product int, diff float, time timestamp, production float"
    )
    plan = top_changes(df, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
