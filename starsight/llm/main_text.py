"""Main text of web pages by a linear-chain conditional random field over their text blocks.

Each block is described by the elements that hold it, their names and its text.
The model scores every block as main text or not and every pair of neighbours, is
trained on pages whose main text is known, and the best labelling of a page is found by
the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.html_blocks import Block, blocks
from starsight.llm.page_examples import starter_pages

MOST_PAGES = 2000  # labelled pages that the model is trained on at most
ROUNDS, STEP, DECAY = 120, 0.15, 1e-3  # of training by gradient ascent
SIZES = (2, 5, 10, 20, 40, 80)  # words: limits between the classes of block length


def describe(block: Block) -> list[str]:
    """The features of a block."""
    words = block.text.count(" ") + 1
    share = block.linked / len(block.text)
    return [
        "any",
        *{f"in {tag}" for tag in block.tags},
        *{f"named {name}" for name in block.names},
        f"own {block.tags[-1] if block.tags else ''}",
        f"words {sum(words > size for size in SIZES)}",
        f"linked {'all' if share > 0.8 else 'some' if share > 0.2 else 'none'}",
        f"ends {block.text[-1] if block.text[-1] in '.!?:' else ''}",
        *(["copyright"] if "©" in block.text else []),
    ]


class BlockTagger:
    """Weights of the field: ``of`` maps a feature to how much it speaks for main text, ``turn`` scores label pairs."""

    def __init__(self, of: dict[str, float], turn: np.ndarray):
        self.of, self.turn = of, turn.tolist()

    def main(self, page: list[Block]) -> list[bool]:
        """Which blocks the best labelling takes as main text."""
        back, best = [], [0.0, 0.0]
        for n, block in enumerate(page):
            score = sum(self.of.get(f, 0.0) for f in describe(block))
            if n:
                from_main = [best[1] + self.turn[1][label] > best[0] + self.turn[0][label] for label in (0, 1)]
                back.append(from_main)
                best = [best[came] + self.turn[came][label] for label, came in enumerate(map(int, from_main))]
            best = [best[0], best[1] + score]
        label, labels = int(best[1] > best[0]), []
        for from_main in [*back[::-1], None]:
            labels.append(bool(label))
            if from_main is not None:
                label = int(from_main[label])
        return labels[::-1][: len(page)]


def _known(page: list[Block], main: str) -> list[int]:
    """Labels of the blocks: those that make up ``main``, in its order."""
    lines, at, labels = main.split("\n"), 0, []
    for block in page:
        hit = at < len(lines) and block.text == lines[at]
        at += hit
        labels.append(int(hit))
    return labels


def train_tagger(pages: DataFrame) -> BlockTagger:
    """A tagger from labelled ``pages`` (html, main: a line for each block of the main text), at most ``MOST_PAGES``.

    Maximises the likelihood of the known labels by gradient ascent, with the label
    probabilities of all pages from one forward-backward pass.
    """
    known = [(blocks(r.html), r.main or "") for r in pages.select("html", "main").limit(MOST_PAGES).collect()]
    known = [(page, _known(page, main)) for page, main in known if page]
    if not known:
        return BlockTagger({}, np.zeros((2, 2)))
    steps = max(len(page) for page, _ in known)
    index: dict[str, int] = {}
    rows = []  # (page and place, feature)
    label = np.zeros((len(known), steps), dtype=int)
    there = np.zeros((len(known), steps), dtype=bool)
    for n, (page, labels) in enumerate(known):
        label[n, : len(page)], there[n, : len(page)] = labels, True
        rows += [(n * steps + k, index.setdefault(f, len(index))) for k, block in enumerate(page) for f in describe(block)]
    place, feature = np.array(rows).T
    weights, turn = np.zeros(len(index)), np.zeros((2, 2))
    speed_w, speed_t = np.full(len(index), 1e-8), np.full((2, 2), 1e-8)
    both = there[:, 1:]
    pairs = np.array([[((label[:, :-1] == a) & (label[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], dtype=float)
    for _ in range(ROUNDS):
        score = np.bincount(place, weights=weights[feature], minlength=there.size).reshape(there.shape)
        own = np.stack([np.zeros_like(score), np.where(there, score, 0)], axis=2)
        ahead, after = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for k in range(1, steps):
            moved = np.logaddexp.reduce(ahead[:, k - 1, :, None] + turn, axis=1) + own[:, k]
            ahead[:, k] = np.where(there[:, k, None], moved, ahead[:, k - 1])
        for k in range(steps - 2, -1, -1):
            moved = np.logaddexp.reduce(turn + (own[:, k + 1] + after[:, k + 1])[:, None, :], axis=2)
            after[:, k] = np.where(there[:, k + 1, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        is_main = np.where(there, np.exp(ahead[:, :, 1] + after[:, :, 1] - total), 0)
        joint = np.exp(ahead[:, :-1, :, None] + turn + (own + after)[:, 1:, None, :] - total[:, :, None, None])
        slope_w = np.bincount(feature, weights=(label - is_main).ravel()[place], minlength=len(index)) / len(known) - DECAY * weights
        slope_t = (pairs - joint[both].sum(axis=0)) / len(known) - DECAY * turn
        speed_w += slope_w**2
        speed_t += slope_t**2
        weights += STEP * 4 * slope_w / np.sqrt(speed_w)
        turn += STEP * slope_t / np.sqrt(speed_t)
    return BlockTagger({name: float(weights[n]) for name, n in index.items()}, turn)


def extract_main_text(pages: DataFrame, tagger: BlockTagger) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text: the blocks of the main text, one a line.

    A null or empty page and a page without main text have an empty text. Repeated rows
    stay repeated; other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page in map(blocks, batch.html):
                texts.append("\n".join(block.text for block, main in zip(page, tagger.main(page), strict=True) if main))
            yield batch[["page_id", "url"]].assign(text=texts).astype({"url": object, "text": object})

    given = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return given.mapInPandas(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, by a tagger trained on the starter pages."""
    found = extract_main_text(spark.read.parquet(f"{root}/pages.parquet"), train_tagger(starter_pages(spark)))
    return found.withColumn("n_chars", F.length("text").cast("long"))
