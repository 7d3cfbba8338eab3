"""A labelled starter set of findings for the secret scan.

Teams that review findings train on their own. Until then this set, drawn by rule
with a fixed seed, shows the forms that credentials take in text and the
look-alikes that scans report by mistake. All values are random.
"""

from __future__ import annotations

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

HEX, BASE64 = "0123456789abcdef", string.ascii_letters + string.digits + "+/"
MARKS = "!#$%&*?^~@+-_"  # that passwords hold
# How credentials are named, and what precedes other long values.
SECRET_NAMES = ["token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "auth", "credential", "private_key", "client_secret"]
OTHER_NAMES = ["commit", "sha256", "checksum", "etag", "build", "order", "invoice", "card", "session", "file", "version", "id", "revision"]
WORDS = ["see", "the", "with", "for", "and", "when", "this", "value", "was", "set", "in", "from", "line", "after", "before", "note"]
SYLLABLES = "the and ing ion er re on an en es ti or te de la le un che ge ver keit ment ci que ra mo lo sta pre ca in au".split()
PATHS = ["src/app/config", "deploy/settings", "notes/2024", "web/page", "src4", "tests/fixtures", "docs/examples"]


def _drawn(rng: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))


def _word(rng: random.Random, low: int, high: int) -> str:
    """A word that can be spoken, as prose in any language has."""
    word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(low, high)))
    return rng.choice([word, word, word.capitalize(), word.upper()])


def _secret(rng: random.Random) -> str:
    value = rng.choice(
        [
            _drawn(rng, HEX, 32, 64),
            _drawn(rng, HEX, 40, 40),
            _drawn(rng, BASE64, 24, 64),
            _drawn(rng, string.ascii_letters + string.digits, 16, 44),
            _drawn(rng, string.ascii_letters, 16, 32),
            _drawn(rng, string.ascii_letters + string.digits + MARKS, 6, 24),
            _drawn(rng, string.ascii_letters, 3, 8) + _drawn(rng, MARKS, 1, 2) + _drawn(rng, string.ascii_letters + string.digits, 2, 8),
            _drawn(rng, string.ascii_letters, 5, 9) + _drawn(rng, string.digits, 2, 5) + _drawn(rng, "-_.", 1, 1) + _drawn(rng, string.ascii_letters, 2, 5),
        ]
    )
    quote = rng.choice(['"', '"', "'", ""])
    return f"{rng.choice(SECRET_NAMES)}{rng.choice([' = ', '=', ': ', ' : '])}{quote}\0{value}\0{quote}"


def _other(rng: random.Random) -> str:
    name = rng.choice(WORDS)
    value = rng.choice(
        [
            _drawn(rng, string.digits, 16, 16),
            f"{rng.choice(WORDS)}.{rng.randint(10, 99)}@mail{rng.randint(0, 9)}.example.com",
            str(uuid.UUID(int=rng.getrandbits(128))),
            f"{rng.randint(2000, 2030)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}T1{rng.randint(0, 9)}:00:00",
            "/".join(rng.choice(WORDS) for _ in range(4)) + f"/page{rng.randint(1, 99)}.html",
            f"+{_drawn(rng, string.digits, 2, 2)}-{_drawn(rng, string.digits, 3, 3)}-{_drawn(rng, string.digits, 8, 8)}",
            "_".join(rng.choice(WORDS) for _ in range(4)) + str(rng.randint(1, 99)),
            _word(rng, 6, 9),
            *[_word(rng, 1, 5), str(rng.randint(0, 99999))] * 2,
        ]
    )
    if rng.random() < 0.3:  # what else is quoted or assigned in prose
        said = " ".join(_word(rng, 1, 4) for _ in range(rng.randint(1, 12))) + rng.choice(["", ".", "!", "?"])
        quote = rng.choice(['"', "'"])
        return f"{name}{rng.choice([' ', ': ', ' = ', '='])}{quote}\0{said}\0{quote}"
    if rng.random() < 0.3:
        return f"{name}{rng.choice([': ', ' = ', '='])}\0{_word(rng, 1, 5)}\0"
    if rng.random() < 0.35:
        name, value = rng.choice(OTHER_NAMES) + rng.choice([" ", ": ", " = "]), rng.choice([value, _drawn(rng, HEX, 40, 64)])
    if rng.random() < 0.15:
        name = rng.choice(SECRET_NAMES) + " = "
        placeholders = ["your-token-here-123", "example-password-1", "changeme12345678", "xxxxxxxxxxxxxxxx1", "test-secret-value-1"]
        value = rng.choice([*placeholders, *[_word(rng, 1, 4), str(rng.randint(0, 99999))] * 2])
    return f"{name} \0{value}\0"


def starter_findings(spark: SparkSession, size: int = 6000, seed: int = 7) -> DataFrame:
    """Findings (text, start, length, path, is_secret), half of them secrets."""
    rng, rows = random.Random(seed), []
    for n in range(size):
        before, after = (" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 6))) for _ in range(2))
        text = f"{before} {_secret(rng) if n % 2 else _other(rng)} {after}"
        _, value, _ = text.split("\0")
        rows.append((text.replace("\0", ""), text.index("\0"), len(value), rng.choice(PATHS), n % 2))
    return spark.createDataFrame(rows, "text string, start int, length int, path string, is_secret int")
