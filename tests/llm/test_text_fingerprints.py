"""Fingerprints and prefix hashes against plain comparisons. All texts are made up for these tests."""

import random

import numpy as np
import pytest

from lodgelink.llm.text_fingerprints import (
    common_extension,
    fingerprint,
    likeness,
    likeness_of,
    prefix_hashes,
    span_hashes,
    with_fingerprints,
)

WORDS = [a + b for a in ("river", "stone", "évening", "walk", "moss", "日本") for b in ("", "s", "side", "er", "ing")]


def plain_extension(a, i, b, j):
    size = 0
    while i + size < len(a) and j + size < len(b) and a[i + size] == b[j + size]:
        size += 1
    return size


def test_spans_and_extensions():
    random.seed(9)
    for _ in range(200):
        a, b = ("".join(random.choices("ab\0😀", k=random.randrange(40))) for _ in "ab")
        i, j = random.randrange(len(a) + 1), random.randrange(len(b) + 1)
        assert common_extension(prefix_hashes(a), i, prefix_hashes(b), j) == plain_extension(a, i, b, j)
    long = "ab" * 100_000
    spans = span_hashes(prefix_hashes(long), np.array([0, 70_000, 1]), np.array([100_000, 170_000, 100_001]))
    assert spans[0] == spans[1] != spans[2]
    assert common_extension(prefix_hashes(long), 2, prefix_hashes(long + "c"), 150_000) == 50_000


@pytest.mark.parametrize("words", [3, 60, 500, 20_000])
def test_likeness(words):
    random.seed(words)
    text, other = (" ".join(random.choices(WORDS, k=words)) for _ in "ab")
    mine = fingerprint(text)
    assert len(mine) < 2000 and mine == fingerprint(text) != fingerprint(text + " ")
    assert likeness(mine, mine) == 1 and likeness(mine, fingerprint("")) == 0
    assert likeness(mine, fingerprint(other)) < 0.3
    cut = len(text) * 3 // 4
    edited = fingerprint(text[:cut] + other[: len(text) - cut])
    assert 0.55 < likeness(mine, edited) <= 0.85 and likeness(mine, edited) == likeness(edited, mine)
    if words >= 500:  # what was moved is found again
        assert likeness(mine, fingerprint("new words first " + text)) > 0.7
        assert likeness(mine, fingerprint(text[cut:] + text[:cut])) > 0.6


def test_texts_that_repeat_themselves():
    for text in ("a" * 5000, "ab " * 2000, "\n" * 40):
        assert len(fingerprint(text)) < 2000
        assert likeness(fingerprint(text), fingerprint(text[: len(text) * 3 // 4] + "other" * (len(text) // 20))) > 0.5


def test_columns(spark):
    rows = [(1, "same text", "x"), (2, "same text", None), (3, None, ""), (4, "", "y"), (4, "", "y")]
    df = with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, Fingerprint string"))
    assert df.columns == ["doc_id", "text", "fingerprint"]
    found = df.collect()
    assert len(found) == 5 and [r.fingerprint for r in found] == [fingerprint(r[1] or "") for r in rows]
    pairs = spark.createDataFrame([(fingerprint("a"), fingerprint("a")), (None, fingerprint("a"))], "a string, b string")
    assert [r[0] for r in pairs.select(likeness_of("a", "b")).collect()] == [1.0, None]
    assert with_fingerprints(spark.createDataFrame([], "text string")).count() == 0
