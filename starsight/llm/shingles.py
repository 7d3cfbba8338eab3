"""Word shingles of whole texts as 64-bit hashes, computed with numpy for many texts at once.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. A text's shingles are its runs of ``WIDTH``
words; a shorter text is one shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
STEP_BYTES = 1 << 21  # hashed at a time, which bounds memory for long texts

_random = np.random.default_rng(20240229)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B]
_PLACE = _random.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown when a longer step needs them."""

    size = 0

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, STEP_BYTES + 1024)
            self.up, self.down = _powers(_BASE, self.size), _powers(pow(_BASE, -1, 1 << 64), self.size)
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of an UTF-8 text."""
    found, at = [], 0
    letters = np.frombuffer(text, dtype=np.uint8)
    while at < len(letters):
        end = min(at + STEP_BYTES, len(letters))
        while end < len(letters) and not _WHITE[letters[end]]:  # a word stays whole
            end += 1
        part = letters[at:end]
        up, down = _POWERS.of(len(part))
        inside = np.concatenate([[False], ~_WHITE[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[part] * up[: len(part)], dtype=np.uint64)])
        if len(start):
            found.append(_mix((total[stop] - total[start]) * down[start] + (stop - start).astype(np.uint64)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _shingles(words: np.ndarray) -> np.ndarray:
    if len(words) >= WIDTH:
        runs = len(words) - WIDTH + 1
        mixed = sum((words[n : n + runs] * _PLACE[n] for n in range(1, WIDTH)), words[:runs] * _PLACE[0])
    else:
        mixed = np.array([(words * _PLACE[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))] * bool(len(words)), np.uint64)
    ordered = np.sort(_mix(mixed))  # np.unique would fill a hash table first, which takes longer
    new = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; null counts as empty."""
    for text in texts:
        yield _shingles(word_hashes((text or "").encode("utf-8", "surrogatepass")))
