"""Packing documents into training sequences of a fixed length with little padding.

A document longer than a sequence fills whole sequences; what remains is one
shorter piece. Only the histogram of piece lengths reaches the driver. Shallow
combinations of lengths that fill a sequence are enumerated, a non-negative
least-squares fit says how often to repeat each, the counts are rounded down,
and what is left of the histogram is packed greedily. Tasks then look up the
seat of each piece by its rank among pieces of its length class.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, saved, table
from vaultline.llm.tokens import word_encoder

WINDOW = 2048
#: Length classes per sequence; a piece is planned as the upper end of its class.
CLASSES = 256
END_OF_DOCUMENT = 1

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "class int, task int, place long")


def cut_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Encode each text, close it with the end id, and cut it into pieces of at most ``window`` ids.

    ``class`` is the piece's length class, ``task`` and ``place`` number the
    pieces of a class within a task.
    """
    step = max(1, window // CLASSES)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        encoder = word_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    kind = -(-len(piece) // step)
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), kind, task, seen[kind]))
                    seen[kind] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECES)


def _combinations(classes: list[int], full: int) -> list[tuple[int, ...]]:
    """One to three of the given length classes that together fill a sequence."""
    have = set(classes)
    found = [(full,)] if full in have else []
    for a in classes:
        if full - a in have and full - a <= a:
            found.append((a, full - a))
        for b in classes:
            if b <= a and full - a - b in have and full - a - b <= b:
                found.append((a, b, full - a - b))
    return found


def non_negative_fit(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` closest to ``target`` (active-set method)."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * len(target)):
        slope = matrix.T @ (target - matrix @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * max(1.0, float(np.abs(target).max())):
            break
        active[best] = True
        while True:
            z = np.zeros_like(x)
            z[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            low = active & (z <= 1e-12)
            if not low.any():
                break
            ratio = x[low] / np.maximum(x[low] - z[low], 1e-300)
            x = x + min(1.0, float(ratio.min())) * (z - x)
            active &= x > 1e-12
        x = z
    return x


def plan_sequences(histogram: dict[int, int], full: int = CLASSES) -> list[tuple[tuple[int, ...], int]]:
    """Length combinations and how often each is packed; together they use the histogram up."""
    left = Counter({k: n for k, n in histogram.items() if n > 0})
    plan = []
    if combos := _combinations(sorted(left), full):
        rows = {k: i for i, k in enumerate(sorted(left))}
        matrix = np.zeros((len(rows), len(combos)))
        for j, combo in enumerate(combos):
            for k in combo:
                matrix[rows[k], j] += 1
        for combo, repeats in zip(combos, non_negative_fit(matrix, np.array([left[k] for k in rows], float)), strict=True):
            repeats = min(int(repeats + 1e-6), *(left[k] // n for k, n in Counter(combo).items()))
            if repeats > 0:
                plan.append((combo, repeats))
                left.subtract({k: n * repeats for k, n in Counter(combo).items()})
    while left := +left:
        combo, room, spare = [], full, Counter(left)
        while fits := [k for k in spare if k <= room]:
            combo.append(max(fits))
            room -= combo[-1]
            spare[combo[-1]] -= 1
            spare = +spare
        repeats = min(left[k] // n for k, n in Counter(combo).items())
        plan.append((tuple(combo), repeats))
        left.subtract({k: n * repeats for k, n in Counter(combo).items()})
    return plan


def _seats(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length class, rows (first rank, pieces per sequence, first sequence, first slot)."""
    seats, taken, sequence = defaultdict(list), Counter(), 0
    for combo, repeats in plan:
        for k, n in Counter(combo).items():
            seats[k].append((taken[k], n, sequence, combo.index(k)))
            taken[k] += n * repeats
        sequence += repeats
    return {k: np.array(rows, np.int64) for k, rows in seats.items()}


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) seated in a sequence of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence; offsets leave no gap. Null and empty texts are
    the end id alone. Repeated rows are packed as often as they occur, a null
    ``doc_id`` stays null, and an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    pieces = saved(cut_pieces(docs, vocabulary, window), "pieces")
    by_task = saved(pieces.groupBy("class", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r["class"]: r["n"] for r in by_task.groupBy("class").agg(F.sum("pieces").alias("n")).collect()}
    seats = _seats(plan_sequences(histogram, -(-window // max(1, window // CLASSES))))
    before = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("class", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("sequence_id long, slot long")
    def seat(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(kind), 2), np.int64)
        kinds, ranks = kind.to_numpy(), rank.to_numpy()
        for k in np.unique(kinds):
            own = kinds == k
            rows = seats[k]
            first, each, sequence, slot = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1].T
            past = ranks[own] - first
            out[own] = np.stack([sequence + past // each, slot + past % each], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "slot"])

    in_order = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(firsts, ["class", "task"])
            .withColumn("seat", seat("class", F.col("first") + F.col("place")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "seat.sequence_id", "seat.slot")
            .withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0)))
            .drop("slot"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the word vocabulary."""
    return pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
