"""Training sequences packed from tokenised examples under several limits at once.

A sequence may hold so many tokens, segments and loss-bearing tokens. That is
vector bin packing, solved by the dot-product heuristic: of the examples that
fit, the next one placed is the one whose sizes have the largest dot product
with the room that is left, so no limit runs out while the others stay unused.
When nothing fits any more, an example is cut to fill the sequence.

Each task packs the rows it reads and holds a bounded pool of examples: no
shuffle, and a lost task is simply repeated.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 256
END_ID = 1  # closes every example
POOL = 512  # examples that a task chooses from
# How byte-level BPE splits text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(path: str):
    """An encoder (text to ids) for the byte-level BPE in a tokenizers JSON file; its added tokens count as such inside texts."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in set(plain))}
    added = {t["content"]: t["id"] for t in made["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in made["model"]["vocab"].items() if token not in added}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
    return partial(encoding.encode, allowed_special="all")


class Pool:
    """Examples waiting to be placed; ``rest`` has what is left of each: tokens, and how many of them bear loss."""

    def __init__(self, limits: tuple[int, int, int]):
        self.limits = np.array(limits, dtype=float)
        self.sizes = np.zeros((POOL, 3))  # tokens, segments, loss-bearing tokens as shares of the limits
        self.items: list[list | None] = [None] * POOL
        self.free = list(range(POOL))[::-1]
        self.tokens = 0

    def add(self, item: list) -> None:
        """``item``: key, ids, first loss-bearing position, start of the part not yet placed."""
        slot = self.free.pop()
        self.items[slot] = item
        self.tokens += len(item[1]) - item[3]
        self._measure(slot)

    def _measure(self, slot: int) -> None:
        _, ids, loss_from, start = self.items[slot]
        self.sizes[slot] = np.array([len(ids) - start, 1, len(ids) - max(start, loss_from)]) / self.limits

    def sequence(self) -> list[tuple[list, int, int]]:
        """The next sequence: (item, start, length) of its pieces."""
        room, pieces = np.ones(3), []
        while len(self.free) < POOL:
            fits = (self.sizes <= room + 1e-12).all(axis=1) & (self.sizes[:, 1] > 0)
            if fits.any():
                slot = int(np.argmax(np.where(fits, self.sizes @ room, -1)))
                item = self.items[slot]
                length = len(item[1]) - item[3]
            else:
                left = np.rint(room * self.limits).astype(int)
                slot = int(np.argmax(self.sizes[:, 0]))
                item = self.items[slot]
                length = int(min(left[0], max(item[2] - item[3], 0) + left[2], len(item[1]) - item[3]))
                if left[1] < 1 or length < 1:
                    break
            pieces.append((item, item[3], length))
            loss = item[3] + length - max(item[3], min(item[2], item[3] + length))
            room = np.maximum(room - np.array([length, 1, loss]) / self.limits, 0)
            item[3] += length
            self.tokens -= length
            if item[3] == len(item[1]):
                self.items[slot], self.sizes[slot] = None, 0
                self.free.append(slot)
            else:
                self._measure(slot)
            if room[0] * self.limits[0] < 0.5:
                break
        return pieces


def _unpadded(pieces: list[tuple[list, int, int]], full: int) -> Iterator[list[tuple[list, int, int]]]:
    """``pieces`` as one full sequence, or else as sequences whose lengths are powers of two, which need no padding."""
    pieces = pieces[::-1]
    left = sum(length for *_, length in pieces)
    while left:
        size = full if left == full else 1 << (left.bit_length() - 1)
        left, now = left - size, []
        while size:
            item, start, length = pieces.pop()
            use = min(length, size)
            now.append((item, start, use))
            size -= use
            if use < length:
                pieces.append((item, start + use, length - use))
        yield now


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    tokens: int = SEQUENCE_TOKENS,
    segments: int = SEQUENCE_SEGMENTS,
    loss_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pieces of examples and where they stand: ``key``, start, length, ids, example_tokens, loss_length, sequence_id, offset.

    ``examples`` has ``key`` and text and may have prompt, a context that bears no loss.
    An example is the ids of its prompt and text and a closing id; each id lies in exactly
    one piece. ``ids`` holds little-endian unsigned 32-bit numbers. Sequences hold
    ``tokens`` ids or, where too little is left for that, a power of two. Null and empty
    texts are examples of the closing id alone; repeated rows are packed as often as they
    come; columns other than the named ones are ignored.
    """
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None)
    kind = examples.schema[key].dataType.simpleString()
    given = examples.select(
        F.col(key).alias("key"), F.coalesce(prompt.cast("string"), F.lit("")).alias("prompt"), F.coalesce("text", F.lit("")).alias("text")
    )
    names = ["key", "start", "length", "ids", "example_tokens", "loss_length", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, pool = byte_bpe(tokenizer), Pool((tokens, segments, loss_tokens))
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def place() -> None:
            nonlocal number
            for pieces in _unpadded(pool.sequence(), tokens):
                at = 0
                for (name, ids, loss_from, _), start, length in pieces:
                    loss = max(0, start + length - max(start, loss_from))
                    rows.append((name, start, length, ids[start : start + length].tobytes(), len(ids), loss, number, at))
                    at += length
                number += 1

        def taken() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names).astype({"key": object})
            rows.clear()
            return out

        for batch in batches:
            for name, context, text in zip(batch.key.astype(object), batch.prompt, batch.text, strict=True):
                before = encode(context) if context else []
                ids = np.array([*before, *encode(text), END_ID], dtype="<u4")
                pool.add([None if pd.isna(name) else name, ids, len(before), 0])
                while not pool.free or pool.tokens > 64 * tokens:
                    place()
                if len(rows) >= 4096:
                    yield taken()
        while pool.tokens:
            place()
        yield taken()

    schema = f"key {kind}, start long, length long, ids binary, example_tokens long, loss_length long, sequence_id long, offset long"
    return given.mapInPandas(pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_examples(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), tokenizer)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
