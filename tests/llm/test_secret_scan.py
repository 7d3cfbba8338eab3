"""The secret scan on held-out findings. All credentials are made up for the test."""

from starsight.llm.secret_findings import starter_findings
from starsight.llm.secret_scan import PLACEHOLDER, describe, find_secrets, train_forest, without_secrets

SCHEMA = "doc_id long, text string, source string, n_chars int, start int"


def test_held_out_findings(spark):
    forest = train_forest(starter_findings(spark))
    held = starter_findings(spark, 1000, seed=8).collect()
    rows = [(n, r.text, r.path, len(r.text), 0) for n, r in enumerate(held)]
    found = {(r.doc_id, r.start) for r in find_secrets(spark.createDataFrame(rows, SCHEMA), forest).collect()}
    secrets = {(n, r.start) for n, r in enumerate(held) if r.is_secret}
    assert len(found & secrets) >= 0.95 * len(secrets)
    assert len(found - secrets) <= 0.05 * len(held)


def test_secrets_are_replaced(spark):
    forest = train_forest(starter_findings(spark))
    value, other = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "Zk3mQ9xT7vB2nL5pR8wY1cD4"
    text = f'\U0001f600 api_key = "{value}" and then token="{other}" end'
    rows = [(1, text, "src", len(text), 7), (1, text, "src", len(text), 7), (2, None, None, None, None), (None, "", "", 0, 0), (3, "plain words " * 50_000, "src", 600_000, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    clean = without_secrets(frame, forest)
    assert clean.columns == frame.columns
    got = sorted(map(tuple, clean.collect()), key=str)
    wanted = f'\U0001f600 api_key = "{PLACEHOLDER}" and then token="{PLACEHOLDER}" end'
    assert got == sorted([(1, wanted, "src", len(wanted), 7)] * 2 + rows[2:], key=str)
    assert without_secrets(frame.limit(0), forest).collect() == []


def test_secrets_of_any_characters(spark):
    """Values without digits, short ones and ones with punctuation, whole; ordinary values stay."""
    forest = train_forest(starter_findings(spark))
    secrets = ["QzRtVbNmKsXwPdFgHjLcYqTz", "gT$k!9w", "pL#v&Rq%Zt*mWx$K", "mK$ vQ!7 zR#w"]
    text = "\n".join(f'password = "{value}"' for value in secrets) + '\ntitle = "the page of the order"\nnote: see the file'
    clean = without_secrets(spark.createDataFrame([(1, text, "src", len(text), 0)], SCHEMA), forest).first()
    for value in secrets:
        text = text.replace(value, PLACEHOLDER)
    assert clean.text == text


def test_long_values_are_described_whole():
    """Two made-up values that differ only after 5,000 characters."""
    plain, mixed = "ab" * 2500 + "ab" * 2500, "ab" * 2500 + "Q7" * 2500
    assert describe(plain, 0, len(plain), None) != describe(mixed, 0, len(mixed), None)
