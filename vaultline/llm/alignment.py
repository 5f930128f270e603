"""Where two tokenizers agree on a text, and which of their tokens stand for each other.

Both tokenizers cut the same bytes. Offsets where tokens of both end divide a
text into groups, the smallest pieces that both can state. They are found by
divide and conquer: bisect for a shared end near the middle of an interval,
then treat both halves alike; an interval without one is a leaf.

Token pairs that overlap are links. Counted over the corpus they tell which
token of one vocabulary a token of the other mostly stands for, for example to
carry embeddings or probabilities over.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, saved, table
from vaultline.llm.tokens import byte_encoder

#: Characters of text aligned at once; a longer text is aligned alone.
_CHARACTERS = 2_000_000
#: A pair of ids as one number: the first tokenizer's id above these bits, the second's within.
_SHIFT = 20

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indices into ``a`` of the values that ``b`` holds too; both are ascending, without repeats.

    All intervals of one depth are halved together. Each looks for a shared
    value in a window about its middle that doubles until it holds one.
    """
    if not len(b):
        return np.zeros(0, np.int64)
    cuts = []
    low, high, reach = np.zeros(1, np.int64), np.full(1, len(a)), np.zeros(1, np.int64)
    while len(low):
        open_ = low < high
        low, high, reach = low[open_], high[open_], reach[open_]
        if not len(low):
            break
        middle = (low + high) // 2
        first, last = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        starts = np.cumsum(last - first) - (last - first)
        tried = np.arange(int((last - first).sum())) + np.repeat(first - starts, last - first)
        distance = tried - np.repeat(middle, last - first)
        at = np.minimum(np.searchsorted(b, a[tried]), len(b) - 1)
        # Nearest first; of two equally near ones the left.
        order = np.where(b[at] == a[tried], 2 * np.abs(distance) + (distance > 0), 4 * len(a) + 4)
        best = np.minimum.reduceat(order, starts)
        found = best < 4 * len(a) + 4
        cut = (middle + np.where(best % 2, best // 2, -(best // 2)))[found]
        cuts.append(cut)
        # Without a shared end in the whole interval it is a leaf.
        wider = ~found & ((first > low) | (last < high))
        low, high, reach = (np.concatenate((low[found], cut + 1, low[wider])),
                            np.concatenate((cut, high[found], high[wider])),
                            np.concatenate((np.zeros(2 * len(cut), np.int64), 2 * reach[wider] + 1)))
    return np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)


class Aligner:
    """Aligns texts between a byte-level vocabulary (a) and a piece vocabulary (b)."""

    def __init__(self, ranks_file: str, pieces_file: str):
        import sentencepiece

        self.a = byte_encoder(ranks_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))]
        self.a_length = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_length = np.array([len(p) for p in self.b_bytes])
        # Each id as written inside and at the end of its side of a group.
        self.written = [f"{i}{mark}" for size, marks in ((self.a.n_vocab, ",|"), (len(self.b_bytes), ",;"))
                        for mark in marks for i in range(size)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text in both vocabularies; none if the second does not give the bytes back."""
        if text:
            whole, b = " " + text, self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole.encode():
                return self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Groups and counted links of each text; the texts are aligned end to end, as one."""
        a, b = zip(*map(self.tokens, texts), strict=True)
        a_from, b_from = (np.cumsum([0, *map(len, side)]) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_cut = shared_ends(a_end, b_end)
        b_cut = np.searchsorted(b_end, a_end[a_cut])

        # Written in order: a group's tokens of a, then those of b.
        a_size, b_size = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_last[a_cut], b_last[b_cut] = True, True
        order[np.arange(len(a)) + np.repeat(b_cut - b_size + 1, a_size)] = a + a_last * self.a.n_vocab
        order[np.arange(len(b)) + np.repeat(a_cut + 1, b_size)] = (
            2 * self.a.n_vocab + b + b_last * len(self.b_bytes))
        groups = ["".join(map(self.written.__getitem__, order[start:end].tolist()))[:-1]
                  for start, end in pairwise((a_from + b_from).tolist())]

        # Every end of either side closes one overlap of a token of a with one of b.
        other = np.flatnonzero(~b_last)
        link_a = np.concatenate((np.arange(len(a)), np.searchsorted(a_end, b_end[other])))
        link_b = np.concatenate((np.searchsorted(b_end, a_end), other))
        text = np.searchsorted(a_from, link_a, "right") - 1
        links = np.sort(text << 40 | a[link_a] << _SHIFT | b[link_b])
        new = np.flatnonzero(np.diff(links, prepend=-1))
        pair_from = np.searchsorted(links[new], np.arange(len(texts) + 1) << 40)
        return {
            "n_a": pa.array(np.diff(a_from)),
            "n_b": pa.array(np.diff(b_from)),
            "n_groups": pa.array(np.diff(np.searchsorted(a_cut, a_from))),
            "n_links": pa.array(np.bincount(text, minlength=len(texts))),
            "groups": pa.array(groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(pair_from.astype(np.int32), links[new] & ((1 << 40) - 1)),
            "times": pa.ListArray.from_arrays(pair_from.astype(np.int32), np.diff(new, append=len(links))),
        }


@lru_cache(maxsize=1)
def aligner(ranks_file: str, pieces_file: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(ranks_file, pieces_file)


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Where runs of neighbouring texts start and end, each of about ``_CHARACTERS``."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t or "") > _CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(t or "")
    if texts:
        yield start, len(texts)


def aligned_tokens(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """The alignment of each document, one row per row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds
    each linked pair of ids once (see ``pair_ids``), ``times`` how often.
    ``portion`` numbers the documents aligned together. A text that is null,
    empty or not given back byte for byte by both vocabularies has no tokens.
    Repeated rows and rows without an id are aligned like any other.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in _portions(texts):
                found = aligner(ranks_file, pieces_file).align(texts[start:end])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"][start:end], **found, "portion": pa.array([portion] * (end - start))})
                portion += 1

    bound_batches(docs.sparkSession)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long,"
              " n_links long, groups string, pairs array<long>, times array<long>, portion long")
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def pair_ids(pair: str) -> tuple[Column, Column]:
    """The two token ids of a pair, as columns."""
    return F.shiftright(pair, _SHIFT).alias("a"), F.col(pair).bitwiseAND((1 << _SHIFT) - 1).alias("b")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents, and whether none of its ``b`` is linked more often."""
    entries = F.explode(F.arrays_zip("pairs", "times"))
    totals = (aligned.select(entries.alias("e")).groupBy(F.col("e.pairs").alias("pair"))
              .agg(F.sum("e.times").alias("count")).select("pair", *pair_ids("pair"), "count"))
    most = totals.groupBy("b").agg(F.max("count").alias("most"))
    return totals.join(most, "b").select("pair", "a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, kept: list[str]) -> DataFrame:
    """What the whole corpus says about each document's links: ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most frequent one of its
    ``b`` id, ``count_sum`` adds up the frequencies. Documents aligned together
    ask for the counts of their pairs as one, so a pair that occurs in every
    document is looked up once per portion and nothing is broadcast.
    """
    asked = aligned.select(F.col("portion").alias("asked_by"), F.explode("pairs").alias("pair")).distinct()
    answers = asked.join(linked_pairs(aligned), "pair").select("asked_by", "pair", "count", "best")
    schema = aligned.select(*kept).schema.add("n_best", "long").add("count_sum", "long")

    def look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        docs = docs.combine_chunks()
        found, times = (docs[c].combine_chunks() for c in ("pairs", "times"))
        at = np.searchsorted(answers["pair"].to_numpy(), found.flatten().to_numpy())
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(found), 0).to_numpy())))
        out = docs.select(kept)
        for name, value in (("n_best", "best"), ("count_sum", "count")):
            values = answers[value].cast(pa.int64()).to_numpy()[at] * times.flatten().to_numpy()
            out = out.append_column(name, pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[ends])))
        return out

    return (aligned.select(*kept, "pairs", "times", "portion").groupBy("portion")
            .cogroup(answers.groupBy("asked_by")).applyInArrow(look_up, schema))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token groups between two vocabularies, as counts and a digest."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(aligned_tokens(table(spark, folder, "documents"), *files)
                    .withColumn("groups_sha256", digest).drop("groups"), "aligned")
    columns = ["doc_id", *_COUNTS, "groups_sha256"]
    return link_support(aligned, columns)
