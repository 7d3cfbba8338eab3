"""The source mix against targets worked out one source at a time."""

import re
from collections import Counter, defaultdict

import pytest

from starsight.llm.source_mix import mix_sources, mixed_documents
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, size string, target int"


def targets(sizes):
    """Shares of all words by weight; what exceeds three times a source's size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    left, open_sources, target = float(sum(sizes.values())), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if unit * weight[s] >= 3 * sizes[s]}
        for s in above or open_sources:
            target[s] = 3.0 * sizes[s] if above else unit * weight[s]
            left -= target[s] if above else 0
        open_sources = open_sources - above if above else set()
    return target


def check(given, mixed, near):
    """``given``: (doc_id, text, source); ``mixed``: (doc_id, size, source_size, target, taken)."""
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for d, text, _ in given}
    source = {d: s for d, _, s in given}
    sizes = Counter({s: 0 for s in source.values()})
    for d, s in source.items():
        sizes[s] += size[d]
    wanted, taken = targets(sizes), defaultdict(int)
    assert sorted(m[0] for m in mixed) == sorted(size)
    for d, words, source_size, target, used in mixed:
        assert (words, source_size) == (size[d], sizes[source[d]])
        assert target == pytest.approx(wanted[source[d]])
        assert used <= 3 * words and (not words or used % words == 0)
        taken[source[d]] += used
    for s, target in wanted.items():
        assert abs(taken[s] - target) <= near(s, target)


def test_mixed_documents(spark):
    root = data_dir("sf0.01")
    given = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    first, again = (sorted(map(tuple, mixed_documents(spark, root).collect())) for _ in range(2))
    assert first == again
    check(given, first, lambda source, target: 0.02 * target)


def test_odd_sources(spark):
    rows = [(n, "w " * (n % 17), "hot" if n % 3 else f"s{n % 12}", "x", n) for n in range(2000)]
    rows += [(5000, "one long text " * 4000, "long", "", 0), (5001, None, None, "", 0), (5002, "a b", None, "", 0), (5003, "", "empty", "", 0), (5004, "x", "", None, None)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "copies"]
    found = [(r.doc_id, r["size"], r.source_size, r.target, r["size"] * r.copies) for r in mixed.collect()]
    check([r[:3] for r in rows], found, lambda source, target: target if source in ("long", None, "") else 17)


def test_no_documents_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = mix_sources(spark.createDataFrame([(1, None, "a", "", 0)], SCHEMA)).collect()
    assert (row["size"], row.source_size, row.target) == (0, 0, 0.0)
