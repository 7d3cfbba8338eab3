"""Packed sequences hold every id once, within all limits."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starsight.llm.packing import END_ID, byte_bpe, pack_examples
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
HARD = ["", " ", "  a  b ", "don't DON'T 's", "a\n\n b\t", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", "   z", "١² 3½", "\U0001f600é", "\0\x7f", "a" * 5000]


def ids_of(text):
    return [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, END_ID]


def check(pieces, wanted, full, segments=256, loss=None):
    """``wanted``: key -> ids. Returns the share of ids in full sequences."""
    by_key, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_key[p.doc_id].append((p.start, np.frombuffer(p.ids, dtype="<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length, p.loss_length))
    got = {key: sum((ids for _, ids in sorted(parts)), []) for key, parts in by_key.items()}
    assert got == wanted
    for key, parts in by_key.items():
        assert [start for start, _ in sorted(parts)] == np.cumsum([0, *[len(ids) for _, ids in sorted(parts)]])[:-1].tolist()
    in_full = 0
    for parts in by_sequence.values():
        parts.sort()
        assert [at for at, *_ in parts] == np.cumsum([0, *[n for _, n, _ in parts]])[:-1].tolist()
        total = sum(n for _, n, _ in parts)
        assert total == full or total < full and total & (total - 1) == 0
        assert len(parts) <= segments and (loss is None or sum(x for *_, x in parts) <= loss)
        in_full += total * (total == full)
    return in_full / max(sum(map(len, wanted.values())), 1)


def test_encoder_gives_the_ids_of_the_tokenizer(spark):
    encode = byte_bpe(TOKENIZER)
    texts = HARD + [r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("text").collect() if r.text]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert [list(encode(t)) for t in texts] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_documents(spark):
    frame = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    wanted = {r.doc_id: ids_of(r.text or "") for r in frame.collect()}
    assert check(pack_examples(frame.coalesce(1), TOKENIZER).collect(), wanted, 2048) > 0.98


def test_several_limits(spark):
    """Prompts bear no loss; odd and clashing columns do no harm."""
    rows = [(n, HARD[n % len(HARD)] or None, "question " * (n % 40), n, "x") for n in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, prompt string, start int, ids string")
    wanted = {n: [*ids_of(prompt)[:-1], *ids_of(text or "")] for n, text, prompt, *_ in rows}
    check(pack_examples(frame.repartition(3), TOKENIZER, tokens=256, segments=5, loss_tokens=100).collect(), wanted, 256, 5, 100)


def test_no_documents_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert pack_examples(spark.createDataFrame([], schema), TOKENIZER).collect() == []
    twice = pack_examples(spark.createDataFrame([(None, "a"), (None, "a")], schema).coalesce(1), TOKENIZER).collect()
    assert sum(p.length for p in twice) == 4 and {p.doc_id for p in twice} == {None}
