"""Exact duplicates and source mixing against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from vaultline.llm import exact_dedup, mixing


def test_spilled_subtrees_and_the_rest_hold_every_string():
    rng, trie, found = random.Random(3), exact_dedup.RadixTrie(), defaultdict(list)
    keys = [b"same start " * rng.randrange(2) + bytes(rng.choices(b"abc", k=rng.randrange(9))) for _ in range(4000)]
    for i, key in enumerate(keys):
        trie.insert(key, i)
        if trie.held > 20_000:
            for text, owner, n in trie.spill(10_000):
                found[text].append((owner, n))
            assert trie.held <= 10_000
    for text, owner, n in trie.items():
        found[text].append((owner, n))
    assert {k: (min(o for o, _ in v), sum(n for _, n in v)) for k, v in found.items()} == {
        k: (keys.index(k), n) for k, n in Counter(keys).items()}
    assert max(map(len, found.values())) > 1


def test_one_text_larger_than_the_bound(monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 1000)
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([5, 4, 3], pa.int64()), "text": ["x" * 5000, "y", "x" * 5000]})
    rows = [tuple(r.values()) for b in exact_dedup._owners(iter([batch])) for r in b.to_pylist()]
    long, short = (hashlib.sha256(t).hexdigest() for t in (b"x" * 5000, b"y"))
    assert sorted(rows) == sorted([(long, 5, 1), (long, 3, 1), (short, 4, 1)])


def test_duplicates_equal_a_plain_grouping(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["ab", "b\t", "ß", "\n"], k=rng.randrange(5))) for _ in range(600)]
    texts += [None, "", "long " * 60_000, "long  " * 60_000] + ["hot"] * 1500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_tilt_solves_the_word_constraint(spark):
    rng = random.Random(2)
    # Shares of the words each source should have; one takes all its copies, one document is very long.
    shares = {"shrinks": 0.2, "grows": 2.5, "stays": 1.0, "full": 3.0, None: 0.01}
    rows = [(i, s, 20 + int(rng.expovariate(0.01))) for s in shares for i in range(300)] + [(999, "shrinks", 200_000)]
    words = Counter()
    for _, s, n in rows:
        words[s] += n
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = spark.createDataFrame([(s, words[s], words[s] * x) for s, x in shares.items()], "source string, source_size long, target double")
    for r in mixing.tilts(sizes, targets).collect():
        own = [n for _, s, n in rows if s == r.source]
        got = sum(n * min(3.0, math.exp(min(700, r.b * n / r.mean))) for n in own)
        assert got == pytest.approx(r.target, rel=1e-3), r.source
        assert (r.b > 0) == (shares[r.source] > 1)
    taken, least = Counter(), {}
    numbered = [(i, s, n) for i, (_, s, n) in enumerate(rows)]
    source = {i: s for i, s, _ in numbered}
    for r in mixing.mix(spark.createDataFrame(numbered, sizes.schema), targets).collect():
        taken[source[r.doc_id]] += r.taken
        least[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    assert taken == pytest.approx(least, abs=40)
