"""Ranked search against a plain scorer. All texts are made up for the tests."""

import math
import re
from collections import Counter

import pytest

from vaultline.llm import search as module
from vaultline.llm.search import benchmark_matches, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k=50):
    """The ranking by the definition, over lists of (id, text)."""
    counted = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    merged = {}
    for i, text in items:
        merged.setdefault(i, set()).update(words(text))
    out = []
    for item, terms in merged.items():
        scores = []
        for i, c in counted:
            n = sum(c.values())
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * (50 + 50 * n * n_docs // total)))
                        for w in terms if w in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


DOCS = [(1, "The cat sat."), (2, "the CAT, the hat"), (3, None), (4, ""), (5, "--- !"), (6, "concatenate"), (7, "Ärger über Ä"),
        (8, "the cat sat."), (8, "the cat sat."), (9, "rare " * 5000 + "cat"), (10, "cat_nap x\x00y"), (11, "ARGER hat")]
ITEMS = [(1, "Cat hat"), (2, None), (3, "ärger Ärger"), (4, "absent"), (5, "the the rare"), (5, "nap"), (6, "y"), (None, "sat")]


def run(spark, docs, items, k=50):
    docs = spark.createDataFrame([(*d, 0, "z") for d in docs], "doc_id long, text string, score int, found string").repartition(3)
    items = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, rank int")
    return sorted((tuple(r) for r in search(docs, items, k).collect()), key=lambda r: (r[0] is not None, r))


@pytest.mark.parametrize("k", [2, 50])
@pytest.mark.parametrize("characters", [5, 1_000_000])
def test_ranking_equals_the_definition(spark, monkeypatch, k, characters):
    monkeypatch.setattr(module, "BLOCK_CHARACTERS", characters)
    want = expected(DOCS, [(i or -1, t) for i, t in ITEMS], k)
    assert run(spark, DOCS, ITEMS, k) == [(None if i == -1 else i, *rest) for i, *rest in want]


def test_documents_without_id_come_last(spark):
    assert run(spark, [(None, "one cat"), (4, "one cat"), (5, "dog dog")], [(1, "cat")]) == [
        (1, 1, 4, expected([(0, "one cat"), (4, "one cat"), (5, "dog dog")], [(1, "cat")])[0][3]),
        (1, 2, None, expected([(0, "one cat"), (4, "one cat"), (5, "dog dog")], [(1, "cat")])[0][3])]


@pytest.mark.parametrize(("docs", "items"), [([], ITEMS), (DOCS, []), ([(1, None)], [(1, None)])])
def test_nothing_to_find(spark, docs, items):
    assert run(spark, docs, items) == []


def test_whole_tables(spark, medium):
    docs, items = (spark.read.parquet(f"{medium}/{t}.parquet").select(i, "text").collect()
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, medium).collect())) == expected(docs, items)
