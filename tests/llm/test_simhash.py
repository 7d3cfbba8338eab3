"""Fingerprints and their links against a plain computation over all pairs."""

import random

import xxhash

from starsight.llm.simhash import fingerprint, similar_fingerprints
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, component_id string, print int"


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[n : n + 3]) for n in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """{fingerprint: fingerprints reachable}, comparing all pairs."""
    groups = {p: {p} for p in prints}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for c in groups[b]:
                    groups[c] = groups[a]
    return groups


def expected(rows):
    prints = [plain_fingerprint(text) for _, text, *_ in rows]
    groups = plain_components(set(prints))
    ids = {}
    for (doc_id, *_), p in zip(rows, prints, strict=True):
        if doc_id is not None:
            ids[p] = min(doc_id, ids.get(p, doc_id))
    return sorted(
        ((doc, f"{p:016x}", min((ids[q] for q in groups[p] if q in ids), default=None)) for (doc, *_), p in zip(rows, prints, strict=True)), key=str
    )


def test_fingerprint_of_odd_texts():
    long = " ".join(str(n % 977) for n in range(600_000))  # read in several steps
    for text in ("", " \n\t", "One", "one  TWO", "a b c", "a b ÀÉ\x0bc D d d d d", "x" * 3_000_000, "é ß " * 40):
        assert fingerprint(text) == plain_fingerprint(text)
    assert fingerprint(long) == fingerprint(long.replace(" ", "\r\n "))


def test_links_of_made_up_documents(spark):
    """Texts are made up; a few words in them differ, so that fingerprints lie close together."""
    rng = random.Random(8)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for group in range(6):
        text = rng.choices(words, k=300)
        for copy in range(60):
            changed = list(text)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(300)] = rng.choice(words)
            rows.append((1000 - group * 100 - copy, " ".join(changed), "clash", 1))
    rows += [rows[0], rows[5], (None, rows[7][1], None, None), (None, "alone here now and", None, None), (5, None, "", 0), (4, "", "", 0), (3, " ", "", 0)]
    assert sorted(map(tuple, similar_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()), key=str) == expected(rows)
    assert similar_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []


def test_crowded_halves_lose_no_link(spark, monkeypatch):
    """With very low limits nearly all fingerprints are found by whole fingerprints."""
    monkeypatch.setattr("starsight.llm.simhash.CROWD", 1)
    root = data_dir("sf0.001")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in documents.collect()]
    assert sorted(map(tuple, similar_fingerprints(documents).collect()), key=str) == expected(rows)
