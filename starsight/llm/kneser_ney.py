"""Document quality from an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word, and the end of the text, from the ``ORDER - 1`` words before it. Counts come from
one half of the trusted documents and are joined order by order; they grow with the trusted text. The other half
tells what sound text scores that the model has not seen: documents above its quantile
in their language are unlike the language and rejected. Text that repeats a few common words can score as well as
any, so documents are also rejected whose share of distinct n-grams lies below a quantile of trusted text.

The log probability of a text is a sum of weights of its n-grams of every order, in which n-grams that trusted text
lacks weigh nothing (see ``_weights``). So each shard of the model scores its own n-grams, and a document's
perplexity follows from the shards' sums. Each batch of documents sends its n-grams packed by shard: neither
texts nor one row per n-gram are shuffled. Documents are scored in portions, so that only one portion's n-grams lie on
disk at a time.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._memory import releasing
from starsight.llm._scratch import Scratch
from starsight.llm.shingles import word_hashes

ORDER = 2
BEGIN, END = 0x5851F42D4C957F2D, 0x14057B7EF767814F  # stand for the words before and after a text
TURN = 21  # bits by which an n-gram's hash is rotated before its next word is added
SHARD_GRAMS = 4_000_000  # n-grams of the model that one task holds, about
SHARD_BITS = range(4, 13)  # the model has 2^4 shards at least and 2^12 at most
KEY_BITS = 40  # of an n-gram's hash within its shard: one unseen n-gram in 250,000 is mistaken for one of the shard's
BATCH_DOCUMENTS = 4096
BATCH_CHARS = 6_000_000
COUNTED_WORDS = 2_000_000  # of trusted text, summed up before they are shuffled
SHARD_DOCUMENTS = 30_000  # whose n-grams, all in one shard, may meet one copy of it
PORTIONS = 4  # in which n-grams are weighed and documents scored, one after another
PORTION_GRAMS = 500_000  # weighed at least in each portion, about
PORTION_DOCUMENTS = 10_000  # at least in each portion, about; fewer documents make fewer portions
QUANTILE = 0.999  # of trusted documents in a language that lie within each limit
PRIOR_WORDS = 20  # words of average trusted text that a short document is scored with
STRETCH = 200  # n-grams within which repetition is judged, so that long texts may use common phrases again
GRAM_SCHEMA = "batch string, shard int, grams binary, position int, doc_id string, lang string, mark string, words long, distinct long"
UNSPACED = re.compile("([\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])")  # kana and Chinese characters


def _words(text: str) -> np.ndarray:
    """Hashes of a text's words between its begin and end marks; a kana or Chinese character is a word of its own."""
    spaced = text if text.isascii() else UNSPACED.sub(r" \1 ", text)
    words = word_hashes(spaced.encode("utf-8", "surrogatepass"))
    return np.concatenate([np.full(ORDER - 1, BEGIN, np.uint64), words, np.array([END], np.uint64)])


def _joined(words: Iterable[np.ndarray]) -> np.ndarray:
    """The hash of n-grams, given their first words, their second words, and so on."""
    return functools.reduce(lambda gram, word: ((gram << np.uint64(TURN)) | (gram >> np.uint64(64 - TURN))) ^ word, words)


def _gram(words: list[Column]) -> Column:
    """``_joined`` as a column."""
    return functools.reduce(lambda gram, word: F.shiftleft(gram, TURN).bitwiseOR(F.shiftrightunsigned(gram, 64 - TURN)).bitwiseXOR(word), words)


def _grams(words: np.ndarray) -> np.ndarray:
    """N-grams of all orders that end at each word; those that end at the begin mark serve as contexts."""
    found = []
    for order in range(1, ORDER + 1):
        first = max(ORDER - 1 - order, 0)
        size = len(words) - first - order + 1
        found.append(_joined(words[first + n : first + n + size] for n in range(order)))
    return np.concatenate(found)


def _distinct(grams: np.ndarray) -> int:
    """How many different n-grams the stretches of a text have, added up."""
    stretch = np.arange(len(grams), dtype=np.uint64) // np.uint64(STRETCH)
    return len(np.unique(grams ^ (stretch * np.uint64(END))))


def _compressed(columns: Iterable[np.ndarray]) -> bytes:
    """Columns as one value, in which bytes of the same rank lie together, as they are alike."""
    columns = list(columns)
    sizes = np.array([len(c) for c in columns], dtype=np.int64)
    return zstandard.compress(sizes.tobytes() + b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns))


def _expanded(packed: bytes, kinds: Iterable[type]) -> list[np.ndarray]:
    """The columns in a value of ``_compressed``, given their types."""
    data, kinds, columns = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8), list(kinds), []
    at = 8 * len(kinds)
    for size, kind in zip(data[:at].view(np.int64), kinds, strict=True):
        width = np.dtype(kind).itemsize
        columns.append(np.ascontiguousarray(data[at : at + size * width].reshape(width, size).T).reshape(-1).view(kind))
        at += size * width
    return columns


def _packed(distinct: np.ndarray, per_gram: np.ndarray, owners: np.ndarray, counts: np.ndarray) -> bytes:
    """Compressed columns; n-grams with equally many documents lie together, as their gaps are alike."""
    first = np.cumsum(per_gram) - per_gram
    steps = np.diff(owners.astype(np.int64), prepend=0)
    steps[first] = owners[first]
    order = np.argsort(per_gram, kind="stable")
    sizes = per_gram[order]
    moved = np.repeat(first[order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(owners))
    return _compressed((np.diff(distinct, prepend=np.uint64(0)), per_gram.astype(np.uint16), steps[moved].astype(np.uint16), counts[moved].astype(np.uint32)))


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, in how many documents each is, and those documents' positions with their counts."""
    distinct, per_gram, steps, counts = _expanded(packed, (np.uint64, np.uint16, np.uint16, np.uint32))
    order = np.argsort(per_gram, kind="stable")
    per_gram = per_gram[order].astype(np.int64)
    owners, first = np.cumsum(steps, dtype=np.int64), np.cumsum(per_gram) - per_gram
    owners -= np.repeat(owners[first] - steps[first], per_gram)
    return np.cumsum(distinct, dtype=np.uint64)[order], per_gram, owners, counts


def _pack(batches: Iterator[pd.DataFrame], shard_bits: int) -> Iterator[pd.DataFrame]:
    """A row for each document, and for each batch and shard the n-grams that its documents have."""
    from pyspark import TaskContext

    part, made = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = batch.text.str.len().cumsum().to_numpy()
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = min(max(int(np.searchsorted(ends, before + BATCH_CHARS, side="right")), at + 1), at + BATCH_DOCUMENTS, len(batch))
            rows = batch.iloc[at:to]
            at, made, name = to, made + 1, f"{part}-{made}"
            # With the document's position in the low 12 bits, one sort brings equal n-grams together.
            keyed, sizes, distinct_grams = [], [], []
            for n, text in enumerate(rows.text):
                words = _words(text)
                grams = _grams(words)
                sizes.append(len(words) - ORDER)
                distinct_grams.append(_distinct(grams[-sizes[-1] - 1 :]))
                if sizes[-1]:
                    keyed.append((grams >> np.uint64(64 - KEY_BITS - shard_bits) << np.uint64(12)) | np.uint64(n))
            yield pd.DataFrame(
                {"batch": name, "shard": None, "grams": None, "position": range(len(rows)), "doc_id": list(rows.doc_id),
                 "lang": list(rows.lang), "mark": list(rows.mark), "words": sizes, "distinct": distinct_grams}
            )
            if not keyed:
                continue
            keys = np.concatenate(keyed)
            del keyed
            keys.sort()
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            pairs, counts = keys[first], np.diff(first, append=len(keys))
            del keys, first
            grams, owners = pairs >> np.uint64(12), pairs & np.uint64(4095)
            edges = np.searchsorted(grams, np.arange((1 << shard_bits) + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
            used = np.flatnonzero(np.diff(edges))
            packed = []
            for shard in used:
                here = slice(edges[shard], edges[shard + 1])
                distinct, per_gram = np.unique(grams[here] & np.uint64((1 << KEY_BITS) - 1), return_counts=True)
                packed.append(_packed(distinct, per_gram, owners[here], counts[here]))
            yield pd.DataFrame({"batch": name, "shard": used, "grams": packed})


def _columns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in GRAM_SCHEMA.split(", ")]
    for frame in frames:
        yield frame.reindex(columns=names).astype({c: object for c in ("batch", "doc_id", "lang", "mark")})


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often texts have each n-gram of the highest order, as its words' hashes, summed up for some texts at a time."""
    waiting: list[np.ndarray] = []

    def summed() -> pd.DataFrame:
        words = [np.concatenate([text[n : len(text) - ORDER + 1 + n] for text in waiting]) for n in range(ORDER)]
        _, first, counts = np.unique(_joined(words), return_index=True, return_counts=True)
        return pd.DataFrame({f"w{n}": column[first].view(np.int64) for n, column in enumerate(words, 1)} | {"count": counts})

    size = 0
    for batch in batches:
        for text in batch.text:
            words = _words(text)
            if len(words) > ORDER:
                waiting.append(words)
                size += len(words)
            if size > COUNTED_WORDS:
                yield summed()
                waiting, size = [], 0
    if waiting:
        yield summed()


def _weights(counts: DataFrame, work: Scratch) -> tuple[DataFrame, float, int]:
    """(gram, weight) of trusted n-grams, the log probability of a word never seen, and the number of n-grams.

    ``counts`` has the words' hashes w1, w2, ... and the count of each n-gram of the highest order. At each order,
    p = (count - discount) / total + back * p of the shorter n-gram, where ``back`` is the share that the discounts
    keep back after the same first words. Below the highest order an n-gram counts the different words seen before it. The
    discounts for counts of 1, 2 and 3 or more follow from how many n-grams have counts of 1 to 4.

    An n-gram never seen has p = back * p of the shorter one, or just the latter after first words never seen. So log p of any word is
    that of an unseen word, plus log(back) of every context before it, plus, for each of its n-grams that was seen,
    log p - log(back) - log p of the shorter one. These terms are the weights; a gram can have one as n-gram and one as context.
    """
    order = len(counts.columns) - 1
    seen = {order: counts}
    for n in range(order - 1, 0, -1):
        later = [F.col(f"w{i + 1}").alias(f"w{i}") for i in range(1, n + 1)]
        seen[n] = work.keep(seen[n + 1].groupBy(*later).agg(F.count(F.lit(1)).alias("count")), f"seen-{n}")
    parts, grams, unseen, shorter = [], 0, 0.0, None
    for n in range(1, order + 1):
        of_count = seen[n].agg(*[F.count(F.when(F.col("count") == c, 1)) for c in range(1, 5)], F.count(F.lit(1))).first()
        one, two, three, four, kinds = of_count
        rate = one / (one + 2 * two) if one and two else 0.5
        discounts = [
            min(max(c - (c + 1) * rate * above / here, 0.1), c - 0.1) if here and above else 0.5
            for c, here, above in ((1, one, two), (2, two, three), (3, three, four))
        ]
        discount = F.element_at(F.array(*map(F.lit, discounts)), F.least("count", F.lit(3)).cast("int"))
        words = [F.col(f"w{i}") for i in range(1, n + 1)]
        names, sums = [f"w{i}" for i in range(1, n)], [F.sum("count").alias("total"), (F.sum(discount) / F.sum("count")).alias("back")]
        own = (F.col("count") - discount) / F.col("total")
        grams += kinds
        if n == 1:
            total, back = seen[1].agg(*sums).first()
            least = (back or 1.0) / (kinds + 1)  # one more for all unseen words
            unseen = float(np.log(least))
            rated = seen[1].withColumn("total", F.lit(total)).select(*words, (own + F.lit(least)).alias("p"), F.lit(least).alias("without"))
        else:
            begun = work.keep(seen[n].groupBy(*names).agg(*sums), f"begun-{n}")
            parts.append(begun.select(_gram(words[:-1]).alias("gram"), F.log("back").alias("weight")))
            last = shorter.select(*[F.col(f"w{i}").alias(f"w{i + 1}") for i in range(1, n)], F.col("p").alias("shorter_p"))
            rated = seen[n].join(begun, names).join(last, [f"w{i}" for i in range(2, n + 1)])
            without = F.col("back") * F.col("shorter_p")
            rated = rated.select(*words, (own + without).alias("p"), without.alias("without"))
        shorter = work.keep(rated, f"order-{n}") if n < order else rated
        weight = F.log(F.col("p") / F.col("without")).alias("weight")
        if n < order:
            parts.append(shorter.select(_gram(words).alias("gram"), weight))
    # Nearly all n-grams have the highest order: they are joined in portions by first word, each written before the next.
    portions = min(kinds // PORTION_GRAMS + 1, PORTIONS)
    for portion in range(portions):
        some = shorter.where(F.pmod("w1", F.lit(portions)) == portion)
        parts.append(work.keep(some.select(_gram(words).alias("gram"), weight.cast("float").alias("weight")), f"weights-{portion}"))
    return functools.reduce(DataFrame.unionAll, parts), unseen, grams


def _pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard of the model in one row: its n-grams in ascending order, each with the sum of its weights."""
    rows = rows.sort_values(["key", "weight"])
    keys, first = np.unique(rows.key.to_numpy(dtype=np.uint64), return_index=True)
    weights = np.add.reduceat(rows.weight.to_numpy(dtype=np.float64), first)
    return pd.DataFrame({"shard": rows.shard.iloc[:1], "model": [_compressed((np.diff(keys, prepend=np.uint64(0)), weights))]})


def _score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of weights by document, from rows that bring a model shard and then the batches that ask it.

    Rows that describe a document, without a shard, are passed on.
    """
    at, known, weights = None, np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        listed = batch[batch.shard.isna()]
        if len(listed):
            yield _scored(listed)
        for row in batch[batch.shard.notna()].itertuples(index=False):
            if (row.shard, row.crowd) != at:
                at, known, weights = (row.shard, row.crowd), np.zeros(0, np.uint64), np.zeros(0)
            if row.model is not None:
                gaps, weights = _expanded(row.model, (np.uint64, np.float64))
                known = np.cumsum(gaps, dtype=np.uint64)
                continue
            distinct, per_gram, owners, counts = _unpacked(row.grams)
            weight = np.zeros(len(distinct))
            if len(known):
                place = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
                weight = np.where(known[place] == distinct, weights[place], 0.0)
            total = np.bincount(owners, weights=np.repeat(weight, per_gram) * counts)
            used = np.unique(owners)
            yield _scored(pd.DataFrame({"batch": row.batch, "position": used, "logp": total[used]}))


def _scored(rows: pd.DataFrame) -> pd.DataFrame:
    whole = {c: "Int64" for c in ("position", "words", "distinct")}
    return rows.reindex(columns=["batch", "position", "doc_id", "lang", "mark", "words", "distinct", "logp"]).astype({c: object for c in ("batch", "doc_id", "lang", "mark")} | {"logp": float} | whole)


def _halves(good: DataFrame) -> DataFrame:
    """Which of the documents ``good`` (doc_id) the model learns from and which measure its limits."""
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    split = good.select("doc_id", half.alias("learnt"), (~half).alias("held_out"))
    sizes = split.agg(*[F.coalesce(F.bool_or(c), F.lit(False)) for c in ("learnt", "held_out")]).first()
    return split if all(sizes) else good.select("doc_id", F.lit(True).alias("learnt"), F.lit(True).alias("held_out"))


def score_quality(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """One row per document: doc_id, lang, mark, words, perplexity, limit, distinct, floor, accepted.

    ``documents`` has doc_id, text and lang; ``trusted`` has the doc_id of documents whose text is
    known to be good. ``mark`` is xxhash64 of the text and tells rows that share a doc_id apart. A document is
    rejected if its perplexity is above its language's ``limit``, the ``quantile`` of the trusted documents held out from
    the model, or if ``distinct``, the share of different n-grams of the highest order in each ``STRETCH``, is below the
    ``floor``, the ``1 - quantile`` of all trusted documents. Of very few trusted documents all serve for both halves.
    A language without trusted documents, or no language, takes the limits of all. A document without words has no
    perplexity and is rejected. Without any trusted text all others are accepted. Repeated rows stay repeated.
    """
    work = Scratch(documents.sparkSession, delete_shuffles=True)
    text = F.coalesce("text", F.lit(""))
    # Ids and marks travel as text: pandas would round long integers beside nulls.
    number = F.col("doc_id").cast("long").cast("string").alias("doc_id")
    given = documents.select(number, text.alias("text"), "lang", F.xxhash64("text").cast("string").alias("mark"))
    known = trusted.select(number)
    good = work.keep(_halves(given.select("doc_id").join(known, "doc_id", "left_semi").distinct()), "good")  # Spark then knows its size before it would shuffle texts
    learnt = given.join(good.where("learnt").select("doc_id"), "doc_id", "left_semi").select("text")
    names = [f"w{n}" for n in range(1, ORDER + 1)]
    counts = learnt.mapInPandas(releasing(_count), ", ".join(f"{n} long" for n in names) + ", count long")
    counts = work.keep(counts.groupBy(*names).agg(F.sum("count").alias("count")), "counts")
    model, unseen, grams = _weights(counts, work)
    work.drop("counts")

    # A larger model has more shards.
    shard_bits = min(max((grams // SHARD_GRAMS).bit_length(), SHARD_BITS[0]), SHARD_BITS[-1])
    shards = 1 << shard_bits
    model = model.select(
        F.shiftrightunsigned("gram", 64 - shard_bits).cast("int").alias("shard"),
        F.shiftrightunsigned("gram", 64 - KEY_BITS - shard_bits).bitwiseAND((1 << KEY_BITS) - 1).alias("key"),
        F.col("weight").cast("float").alias("weight"),
    )
    model = work.keep(model.groupBy("shard").applyInPandas(_pack_shard, "shard int, model binary"), "model")
    work.drop(*[f"{made}-{n}" for made in ("seen", "begun", "order", "weights") for n in range(max(ORDER + 1, PORTIONS))])

    # Each crowd of batches meets its own copy of the model, one shard to a task.
    size = documents.count()
    portions = min(size // PORTION_DOCUMENTS + 1, PORTIONS)
    crowds = size // (portions * SHARD_DOCUMENTS * shards) + 1
    table = model.withColumn("crowd", F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))))
    place = F.col("crowd") * shards + F.coalesce("shard", F.pmod(F.xxhash64("batch", "position"), F.lit(shards)).cast("int"))
    scored = []
    for portion in range(portions):
        texts = given.where(F.pmod(F.xxhash64("doc_id", "mark"), F.lit(portions)) == portion)
        packed = texts.mapInPandas(releasing(lambda rows: _columns(_pack(rows, shard_bits))), GRAM_SCHEMA)
        asking = packed.withColumn("batch", F.concat(F.lit(f"{portion}-"), "batch")).withColumn("crowd", F.pmod(F.xxhash64("batch"), F.lit(crowds)).cast("int"))
        met = table.unionByName(asking, allowMissingColumns=True).repartitionById(shards * crowds, place.cast("int"))
        met = met.sortWithinPartitions("shard", "crowd", F.col("grams").isNotNull())
        rows = met.mapInPandas(releasing(_score), "batch string, position int, doc_id string, lang string, mark string, words long, distinct long, logp double")
        scored.append(work.keep(rows, f"rows-{portion}"))
    rows = functools.reduce(DataFrame.unionAll, scored)
    sums = rows.where("logp is not null").groupBy("batch", "position").agg(F.sum("logp").alias("above_unseen"))
    scored = rows.where("logp is null").drop("logp").join(sums, ["batch", "position"], "left").join(good, "doc_id", "left")
    scored = scored.withColumn("logp", F.col("above_unseen") + unseen * (F.col("words") + 1))  # the end counts as a word
    scored = work.keep(scored.drop("above_unseen"), "scored")
    work.drop("model", *[f"rows-{portion}" for portion in range(portions)])

    lang, good = F.coalesce("lang", F.lit("")).alias("of"), scored.where("held_out and words > 0")
    usual = F.sum("logp") / F.sum("words")
    # Tables by language are kept: Spark then knows how small they are, and no language's documents meet in one task.
    means = work.keep(good.groupBy(lang).agg(usual.alias("mean")), "means")
    everywhere = good.agg(usual.alias("any_mean"))
    rated = scored.withColumn("of", lang).join(means, "of", "left").crossJoin(everywhere)
    prior = F.coalesce("mean", "any_mean", F.lit(0.0)) * PRIOR_WORDS
    perplexity = F.when(F.col("words") > 0, F.exp(-(F.col("logp") + prior) / (F.col("words") + PRIOR_WORDS)))
    distinct = F.when(F.col("words") > 0, F.col("distinct") / (F.col("words") + 1)).alias("distinct")
    rated = work.keep(rated.select(F.col("doc_id").cast("long"), "lang", "of", F.col("mark").cast("long"), "words", "learnt", "held_out", perplexity.alias("perplexity"), distinct), "rated")

    floor = F.percentile_approx("distinct", 1 - quantile, 10_000)
    limit = F.percentile_approx(F.when(F.col("held_out"), F.col("perplexity")), quantile, 10_000)
    good = rated.where("learnt or held_out")
    limits = work.keep(good.groupBy("of").agg(floor.alias("own_floor"), limit.alias("own_limit")), "limits")
    overall = good.agg(floor.alias("any_floor"), limit.alias("any_limit"))
    rated = rated.join(limits, "of", "left").crossJoin(overall)
    rated = rated.withColumn("floor", F.coalesce("own_floor", "any_floor")).withColumn("limit", F.coalesce("own_limit", "any_limit"))
    within = F.coalesce((F.col("perplexity") <= F.col("limit")) & (F.col("distinct") >= F.col("floor")), F.lit(True))
    accepted = F.col("perplexity").isNotNull() & within
    return rated.select("doc_id", "lang", "mark", "words", "perplexity", "limit", "distinct", "floor", accepted.alias("accepted"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents labelled as good."""
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document, and whether the limits of its language accept it."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), trusted_documents(spark, root))
