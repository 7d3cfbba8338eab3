"""Distributed ordering helpers equal their single-window definitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starsight.operators._prefix import next_in_group, prefix_totals


def test_next_in_group_matches_lead_with_a_hot_key(spark):
    # Made-up rows: key 1 holds most rows (spanning many range partitions), plus ties in time.
    rows = [(1, i // 3, i) for i in range(3000)] + [(k, t, 10_000 + k * 10 + t) for k in range(2, 40) for t in range(5)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint").repartition(7)
    got = next_in_group(df, "k", ["t", "id"], "t", "nxt", partitions=16)
    want = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_prefix_totals_match_a_running_sum(spark):
    rows = [(v, (v * 7) % 5 + 1) for v in range(-200, 300, 3)]
    hist = spark.createDataFrame(rows, "v bigint, n bigint")
    got = {r.v: (r.before_n, r.total_n) for r in prefix_totals(hist, "v", ["n"], partitions=9).collect()}
    total = sum(n for _, n in rows)
    running = 0
    for v, n in sorted(rows):
        assert got[v] == (running, total)
        running += n


def test_sessions_in_group_matches_a_plain_scan_with_a_hot_key(spark):
    import datetime as dt

    from starsight.operators._prefix import sessions_in_group

    base = dt.datetime(2024, 1, 1)
    # Made-up events: key 1 is hot with gaps around the 30-minute boundary; others are small.
    gaps = [0, 5, 29, 30, 31, 0, 45, 10, 10, 10, 60, 29]
    rows, t = [], base
    for i in range(1200):
        t = t + dt.timedelta(minutes=gaps[i % len(gaps)])
        rows.append((1, t, i))
    for k in range(2, 30):
        for j in range(6):
            rows.append((k, base + dt.timedelta(minutes=17 * j * (k % 3 + 1)), 5000 + k * 10 + j))
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id bigint").repartition(5)
    got = {(r.k, r.id): r.s for r in sessions_in_group(df, "k", "t", "id", 1800, "s", partitions=13).collect()}
    want = {}
    by_key: dict = {}
    for k, ts, i in rows:
        by_key.setdefault(k, []).append((ts, i))
    for k, evs in by_key.items():
        evs.sort()
        start, prev = None, None
        for ts, i in evs:
            if prev is None or ts - prev >= dt.timedelta(minutes=30):
                start = ts
            want[(k, i)] = start
            prev = ts
    assert got == want
