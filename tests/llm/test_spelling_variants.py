"""Near words, forms and roots against a comparison of all pairs of words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketlake.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        near_counts[word] = len(near)
        forms[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out[word] = (form, root, n, near_counts[word], counts[form] if form else None)
    return out


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(500)} | {"aaaa", "aaaaa", "ab", "ba"}
    return {word: rng.choice([1, 2, 10, 20, 100, 200, 1000, 2000, 20_000]) for word in sorted(words)}


def test_variants(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spelling_variants.variants(rows).collect()
    assert len(got) == len(counts)
    want = plain_variants(counts)
    assert any(form and root != form for form, root, *_ in want.values())
    assert {r.word: tuple(r)[1:] for r in got} == want


def test_word_counts(spark):
    texts = [None, "", " 12 ", "Straße strasse STRASSE", "ÀÉ àé Àé", "x" * 300_000 + " a-b", "A_b", "abĀab"]
    rows = [(i, text, 9, "clash") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, word string").repartition(3)
    want = Counter({"straße": 2, "strasse": 4, "ÀÉ": 2, "àé": 2, "Àé": 2, "x" * 300_000: 2, "ab": 4})
    assert {r.word: r.n for r in spelling_variants.word_counts(docs, min_length=2).collect()} == want
    assert {r.word for r in spelling_variants.word_counts(docs, min_length=1, min_count=4).collect()} == {"strasse", "a", "b", "ab"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants.variants(spelling_variants.word_counts(docs)).count() == 0
