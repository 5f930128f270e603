"""Ranked lexical search without an index: one scan of the documents answers all queries.

The words of all queries form one Aho-Corasick automaton. Every word stands
between guards, so only whole words match, and each document's word counts are
read off its text in a single pass. Scores weigh rare words more and repeated
words less and less, with longer documents discounted (BM25).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, saved, table

#: Each byte of UTF-8 text as matched: small letters for A to Z, a guard for signs and blanks.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of query text answered in one scan; a longer query has a scan of its own.
BLOCK_CHARACTERS = 1_000_000
#: What a query counts for besides its text, since every document in hand has a score for it.
_QUERY = 200


def folded(text: str | None) -> bytes:
    """A text's words in UTF-8, with at least one space around each."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED) + b" "


@lru_cache(maxsize=1)
def automaton(terms: tuple[bytes, ...]):
    """Finds the place in ``terms`` of every word in folded text; one automaton per worker process."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", i)
    if terms:
        found.make_automaton()
    return found


def term_counts(docs: DataFrame, terms: tuple[bytes, ...]) -> DataFrame:
    """Per document its number of words (``size``) and how often it holds each of ``terms``.

    ``found`` lists places in ``terms``, ``times`` their counts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(terms)
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch["text"].to_pylist():
                words = folded(text)
                counts = Counter(i for _, i in matcher.iter(words.decode("latin-1"))) if terms else {}
                sizes.append(len(words.split()))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "size": pa.array(sizes, pa.int64()),
                "found": pa.array(found, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int64()))})

    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, size long, found array<int>, times array<long>")


class Scorer:
    """Scores documents for every query of a block and keeps the best ``k`` of each."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray, documents: int, words: int, k: int):
        self.weights, self.documents, self.words, self.k = weights, documents, words, k
        self.queries = len(queries)
        # The queries that hold each term, term after term.
        pairs = sorted((t, q) for q, terms in enumerate(queries) for t in terms)
        self.held_by = np.array([q for _, q in pairs], np.int64)
        self.first = np.searchsorted(np.array([t for t, _ in pairs], np.int64), np.arange(len(weights) + 1))
        self.best = np.zeros((3, 0), np.int64)  # query, score, document
        self.floor = np.ones(len(queries), np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray, found: np.ndarray, times: np.ndarray) -> None:
        """Score a batch; document ``i`` has the entries from ``ends[i]`` to ``ends[i + 1]``."""
        document = np.repeat(np.arange(len(ids)), np.diff(ends))
        discount = 100 - 50 + (50 * sizes * self.documents) // self.words
        part = self.weights[found] * (1_000_000_000 * times // (1000 * times + 20 * discount[document]))
        # Give each term's part to all queries that hold the term.
        spread = self.first[found + 1] - self.first[found]
        at = np.arange(spread.sum()) + np.repeat(self.first[found] - np.cumsum(spread) + spread, spread)
        cell = np.repeat(document, spread) * self.queries + self.held_by[at]
        # Sums stay far below 2**53, so doubles hold them exactly.
        scores = np.bincount(cell, np.repeat(part, spread), len(ids) * self.queries).astype(np.int64)
        document, query = np.nonzero(scores.reshape(-1, self.queries) >= self.floor)
        new = np.stack((query, scores[document * self.queries + query], ids[document]))
        both = np.concatenate((self.best, new), axis=1)
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        rank = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self.best = both[:, rank < self.k]
        full = self.best[:, rank[rank < self.k] == self.k - 1]
        self.floor[full[0]] = full[1]


def _ranked(docs: DataFrame, queries: dict, k: int) -> DataFrame:
    """The best documents of one block of queries, given as words by query id."""
    spark = docs.sparkSession
    terms = tuple(sorted(set().union(*queries.values())))
    place = {t: i for i, t in enumerate(terms)}
    own = [[place[t] for t in words] for words in queries.values()]
    counts = saved(term_counts(docs, terms), "term-counts")
    total = counts.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("words")).first()
    # At most one row for each query word.
    holding = np.zeros(len(terms))
    for row in counts.select(F.explode("found").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total.documents + 2) / (2 * holding + 1))).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(own, weights, total.documents, total.words, k)
        for batch in batches:
            found, times = batch["found"], batch["times"]
            ends = np.concatenate(([0], np.cumsum(found.value_lengths().to_numpy())))
            scorer.add(batch["doc_id"].to_numpy(), batch["size"].to_numpy(), ends,
                       found.flatten().to_numpy(), times.flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in scorer.best], ["query", "score", "doc_id"])

    # Documents without an id rank behind all others of the same score.
    last = (1 << 63) - 1
    best = (counts.where("size(found) > 0").withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(last)))
            .mapInArrow(score, "query long, score long, doc_id long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame(list(enumerate(queries)), "query long, item_id long")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(ids), "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(last)).alias("doc_id"), "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Only documents that share a word with
    the item are listed, equal scores by ascending id. Null and empty texts
    match nothing. Rows of items with the same id make up one item; repeated
    documents rank one by one. Items are answered in blocks of bounded size,
    each with one scan of the documents.
    """
    blocks, block, size = [], {}, 0
    for row in items.select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator():
        if size + len(row.text or "") + _QUERY > BLOCK_CHARACTERS and row.item_id not in block and block:
            blocks.append(_ranked(docs, block, k))
            block, size = {}, 0
        block.setdefault(row.item_id, set()).update(folded(row.text).split())
        size += len(row.text or "") + _QUERY
    result = _ranked(docs, block, k)
    for other in blocks:
        result = result.unionByName(other)
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to find leaked or related text."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
