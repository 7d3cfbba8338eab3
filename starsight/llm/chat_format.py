"""Conversations as training examples, one for each reply.

Every assistant turn becomes its own example: all turns before it are context
and only that reply is trainable. Turns after the last reply, which train
nothing, stay in a closing example without a loss span, so the output always
holds the whole conversation.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts
every ``<``, any number of backslashes and ``|`` get one more backslash, so no
text can contain a control string and reading back removes exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _literal(control: str) -> str:
    return rf"\Q{control}\E"


def reply_examples(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per reply: conv_id, example (turns it holds), formatted, loss_start, loss_length.

    ``turns`` has conv_id, turn, role and text. The loss span counts code points
    of ``formatted``; it is null in the closing example of a conversation that
    does not end with a reply. A null role or text counts as empty, a null turn comes
    first, turns that tie are ordered by role and text, and repeated rows stay
    repeated. Rows without a conv_id cannot be joined up: each is a conversation of its own.
    """
    said = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    whole = said.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("said")).alias("said"))
    written = whole.withColumn(
        "written",
        F.transform("said", lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT), escape(t.text), F.lit(END))),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("said")),
        lambda n: (F.element_at("said", n).role == role) | (n == F.size("said")),
    )
    each = written.select("conv_id", "alone", "said", "written", F.explode(ends).alias("example")).select(
        "conv_id",
        "alone",
        "example",
        F.concat_ws("", F.slice("written", F.lit(1), F.col("example"))).alias("formatted"),
        F.element_at("said", F.col("example")).alias("last"),
    )
    trained = F.when(F.col("last.role") == role, F.length(escape(F.col("last.text"))))
    return each.select(
        "conv_id",
        "alone",
        "example",
        "formatted",
        (F.length("formatted") - len(END) - trained).alias("loss_start"),
        trained.alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted example holds."""
    parts = F.filter(F.split(formatted, _literal(TURN), -1), lambda _, n: n > 0)
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.split(part, _literal(TEXT), -1)[0]).alias("role"),
            unescape(F.split(F.split(part, _literal(TEXT), -1)[1], _literal(END), -1)[0]).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them, to compare with the source.

    n_turns and turns_sha256 (role, line feed, text, line feed for each turn) come from
    the longest example; loss_chars and loss_sha256 from the text under the loss
    spans of all examples in order; formatted_chars is the length of all examples.
    """
    examples = reply_examples(turns)
    under = unescape(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    read = examples.groupBy("conv_id", "alone").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length").isNotNull(), F.struct("example", under.alias("text"))))).alias("trained"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    loss = F.concat_ws("", F.transform("trained", lambda t: t.text))
    read = read.select("conv_id", read_turns(F.col("longest")).alias("turns"), loss.alias("loss"), "formatted_chars")
    line = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", line), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
