"""Token alignment against a plain count of overlapping byte ranges. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vaultline.llm.alignment import aligned_tokens, document_alignment, link_support, linked_pairs, shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "the the thought", "the the thought", "  two  spaces\n\n\tand a tab ", "naïve Straße 日本語 🙂🙂 é",
    "▁ is given back as a space", "</s><unk><|endoftext|><s>", "a\x00b", "x" * 3000, "12345678901234567890", "strawberries " * 3000,
]


@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)))
def test_shared_ends_are_the_intersection(a, b):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    assert a[shared_ends(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def token_bytes():
    """Both tokenizers' tokens as (id, bytes), from their own libraries."""
    import sentencepiece

    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [i for i in range(256) if i not in plain]
    shown = {chr(i): bytes([i]) for i in plain} | {chr(256 + n): bytes([i]) for n, i in enumerate(rest)}
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    return (lambda t: [(i, b"".join(shown[c] for c in a.id_to_token(i))) for i in a.encode(" " + t, add_special_tokens=False).ids],
            lambda t: [(i, piece(i)) for i in b.encode(t)])


def expected(texts):
    """Every document's row, from all pairs of byte ranges that overlap."""
    encode_a, encode_b = token_bytes()
    rows, links, counts = [], [], Counter()
    for text in texts:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if b"".join(x for _, x in a) != b"".join(x for _, x in b) or (text and b"".join(x for _, x in b) != (" " + text).encode()):
            a, b = [], []
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, x in side:
                found.append((i, at, at + len(x)))
                at += len(x)
            spans.append(found)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, own, i, j = [], [], 0, 0
        for cut in cuts:
            ga, gb = [], []
            while i < len(a) and spans[0][i][2] <= cut:
                ga.append(spans[0][i])
                i += 1
            while j < len(b) and spans[1][j][2] <= cut:
                gb.append(spans[1][j])
                j += 1
            groups.append(",".join(str(x[0]) for x in ga) + "|" + ",".join(str(x[0]) for x in gb))
            own += [(x[0], y[0]) for x in ga for y in gb if x[1] < y[2] and y[1] < x[2]]
        counts.update(own)
        links.append(own)
        rows.append((len(a), len(b), len(groups), len(own), ";".join(groups)))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*row, sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own))
            for row, own in zip(rows, links, strict=True)], counts


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, groups string, portion int").repartition(3)
    aligned = aligned_tokens(docs, *FILES).cache()
    want, counts = expected(TEXTS)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    got = {r.doc_id or 0: tuple(r)[1:] for r in link_support(aligned, columns).collect()}
    assert [got[i] for i in range(len(TEXTS))] == want
    assert want[7][0] == 0 and want[5][0] > 0
    assert {(r.a, r.b): r["count"] for r in linked_pairs(aligned).collect()} == counts


def test_job_gives_digests_of_whole_groups(spark, small):
    got = {r.doc_id: r for r in document_alignment(spark, small).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    want, _ = expected(list(texts.values()))
    assert set(got) == set(texts)
    for doc_id, (*numbers, groups, n_best, count_sum) in zip(texts, want, strict=True):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(got[doc_id]) == (doc_id, *numbers, digest, n_best, count_sum)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_align(spark, texts):
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    rows = link_support(aligned_tokens(docs, *FILES), ["doc_id", "n_a"]).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 0)] * len(texts)
