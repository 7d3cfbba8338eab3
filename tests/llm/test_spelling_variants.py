"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

from starsight.llm import spelling_variants as variants
from starsight.llm.spelling_variants import document_words, spelling_variants
from starsight.llm.word_acceptor import Acceptor


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    same = next((n for n in range(len(b)) if a[n] != b[n]), len(b))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same + 1 :] == b[same:])


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and one_edit(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out, key=str)


def made_words(seed, size=400):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(size)]
    return [w for w in words for _ in range(rng.choice([2, 5, 6, 30, 200]))]


def test_automaton():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(300)})
    acceptor = Acceptor(words)
    found = [frozenset((words[a], words[b])) for a, b in acceptor.one_edit_apart()]
    assert len(found) == len(set(found)) and set(found) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    assert len(acceptor.ends) < len({w[:n] for w in words for n in range(len(w) + 1)}) / 2  # shared endings are stored once
    assert list(Acceptor([]).one_edit_apart()) == list(Acceptor(["x" * 5000]).one_edit_apart()) == []


def test_variants(spark):
    words = made_words(3)
    rows = [(w, n, "x", None) for n, w in enumerate([*words, None, None, "", *["y" * 20_000] * 5, *["y" * 19_999] * 30])]
    frame = spark.createDataFrame(rows, "word string, n long, form string, root string")
    assert sorted(map(tuple, spelling_variants(frame).collect()), key=str) == expected([r[0] for r in rows])
    assert spelling_variants(frame.limit(0)).collect() == []


def test_large_groups_are_cut(spark, monkeypatch):
    """With a very low limit every group is cut down to one letter."""
    monkeypatch.setattr(variants, "GROUP_LETTERS", 1)
    words = made_words(4, 150)
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, found), key=str) == expected(words)


def test_words_of_texts(spark):
    texts = ["Élan ÉLAN elan-Elan x9y", None, "", "a×b÷c_dĀe", "Z" * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter(tuple(r) for r in document_words(frame).collect())
    lowered = str.maketrans(variants.CAPITALS, variants.SMALL)
    assert found == Counter((n, w.translate(lowered)) for n, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
