"""Spelling variants against comparing all words with all."""

from __future__ import annotations

import random

import pytest

from quarry.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def plain_variants(n: dict[str, int], ratio: int) -> list[tuple]:
    near = {w: sorted((x for x in n if one_apart(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: some[0] if some and n[some[0]] >= ratio * n[w] else None for w, some in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("crowd", [20_000, 5])
def test_variants(spark, crowd):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(500)} | {"a" * k for k in range(6, 30)} | {"abc" * 4, "x" * 3000, "x" * 3001}
    n = {w: int(5 * 10 ** (rng.random() * 4)) for w in sorted(words)}
    n |= {"abcabcabcab": 7, "abcabcabca": 7}  # a tie
    rows = spark.createDataFrame([(w, k, "x") for w, k in n.items()] + [(None, 9, "x")], "word string, n int, key string")
    found = spelling.group_variants(rows, crowd=crowd).collect()
    assert sorted(map(tuple, found)) == plain_variants(n, 5)


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(none).count() == 0
    assert spelling.group_variants(spark.createDataFrame([("lonely", 5)], "word string, n long")).collect() == [("lonely", None, "lonely", 5, 0, None)]


def test_words(spark):
    rows = [(1, "Straße STRASSE, straße; été-Évènement 12thousand34"), (2, None), (3, ""), (3, "thousand THOUSAND strasse\x00strasse")]
    docs = spark.createDataFrame(rows, "word int, text string")
    assert {r.word: r.n for r in spelling.count_words(docs, least_count=2).collect()} == {"strasse": 3, "straße": 2, "thousand": 3}
    assert "Évènement" in {r.word for r in spelling.count_words(docs, least_count=1).collect()}
    assert spelling.count_words(docs.limit(0)).count() == 0
