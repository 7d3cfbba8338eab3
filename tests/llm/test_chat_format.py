"""Chat examples read back exactly. All turns are made up for the test."""

import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from starsight.llm.chat_format import END, TEXT, TURN, conversation_digests, reply_examples
from tests.conftest import data_dir

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"
HARD = ["", TURN, END, f"<\\|end|>{TEXT}", "<\\\\|text|>\\", r"\### Assistant: </turn> ok", "<<||", "a\né\U0001f600 ", "<|", "$1 \\1"]


def digests(turns):
    """The digests of whole conversations, straight from their turns."""
    out = []
    for conv, said in groupby(sorted(turns, key=lambda t: (t[0], t[1])), key=lambda t: t[0]):
        said = [(role or "", text or "") for _, _, role, text, *_ in said]
        whole, loss = "".join(f"{r}\n{t}\n" for r, t in said), "".join(t for r, t in said if r == "assistant")
        out.append((conv, len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return out


def read(frame):
    return sorted(tuple(r)[:5] for r in conversation_digests(frame).collect())


def test_hard_texts(spark):
    turns = [(c, n, ("user", "assistant", "system", TURN)[(n + c) % 4], HARD[(n * c + n) % len(HARD)], "") for c in range(1, 12) for n in range(c)]
    turns += [(50, 0, None, None, ""), (51, 0, "assistant", None, ""), (52, 0, "user", "x" * 200_000, "")]
    assert read(spark.createDataFrame(turns, SCHEMA)) == digests(turns)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(st.sampled_from("<|\\>endtur \n"), max_size=12), min_size=1, max_size=40))
def test_any_text(spark, texts):
    turns = [(n // 3, n, ("user", "assistant")[n % 2], text, None) for n, text in enumerate(texts)]
    assert read(spark.createDataFrame(turns, SCHEMA)) == digests(turns)


def test_each_reply_is_an_example(spark):
    said = [("user", "q1"), ("assistant", "a1"), ("user", "q2"), ("assistant", "a2"), ("user", "q3")]
    rows = reply_examples(spark.createDataFrame([(1, n, *s, "") for n, s in enumerate(said)], SCHEMA)).orderBy("example").collect()
    assert [r.example for r in rows] == [2, 4, 5]
    trained = [r.loss_length and r.formatted[r.loss_start : r.loss_start + r.loss_length] for r in rows]
    assert trained == ["a1", "a2", None]
    assert "q2" not in rows[0].formatted and "a1" in rows[1].formatted


def test_rows_without_conversation_and_no_rows(spark):
    assert read(spark.createDataFrame([], SCHEMA)) == []
    alone = spark.createDataFrame([(None, 0, "user", "a", ""), (None, 1, "assistant", "b", "")], SCHEMA)
    assert [r.n_turns for r in conversation_digests(alone).collect()] == [1, 1]


def test_all_conversations(spark):
    frame = spark.read.parquet(f"{data_dir('sf0.01')}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert read(frame) == digests([tuple(r) for r in frame.collect()])
