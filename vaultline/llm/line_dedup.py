"""Removing lines that repeat an earlier line, up to one changed, added or missing word.

Lines of the same words are repeats at any length; white space between and
around words does not count. Other lines must be long enough for one word to
make little difference.

A line's deletion neighbourhood is the line without each one of its words.
Two lines lie within one edit exactly if both lose the same position and
agree, or one is what the other becomes by losing a word. The neighbourhoods
are emitted as hashed keys and grouped, so similar lines meet without being
compared pair by pair. Only lines that share one half with another line can
have such a partner; the rest emit nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import BLANK, bound_batches, saved, table
from vaultline.llm.hashing import hashed_words, mix, powers

#: In shorter lines one other word makes another line, so only their exact repeats go.
MIN_WORDS = 10
#: Lines gathered before they are handed on.
_WAITING = 200_000
_SAME, _GAP, _HEAD, _TAIL, _CHECK = (mix(np.array([k], np.uint64))[0] for k in range(1, 6))


class _Runs:
    """Hashes of any run of words of a text in constant time each."""

    def __init__(self, words: np.ndarray):
        self.up, self.down = powers(len(words) + 2)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=self.sums[1:])

    def run(self, start, end):
        """The words from ``start`` up to ``end``."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def without_each(self) -> np.ndarray:
        """The whole text, once without each of its words."""
        return self.sums[:-1] + (self.sums[-1] - self.sums[1:]) * self.down[1]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, line, words, content, check, halves) of every line that is not blank; shorter ones have no halves.

    ``content`` and ``check`` are two hashes of the words. ``halves`` holds
    hashes of the line's first and last half by turns.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, waiting = [], 0
            for doc_id, text in zip(batch["doc_id"].to_numpy(), batch["text"].to_pylist(), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                at, words = hashed_words(data)
                breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
                edges = np.concatenate(([0], np.searchsorted(at, breaks), [len(words)]))
                lines = np.flatnonzero(np.diff(edges))
                start, end = edges[lines], edges[lines + 1]
                n, runs, again = end - start, _Runs(words), _Runs(mix(words + _CHECK))
                halves = []
                for half in (n // 2, (n - 1) // 2):  # a partner may be a word shorter or longer
                    size = half.astype(np.uint64)
                    halves += [mix(runs.run(start, start + half) + size * _HEAD), mix(runs.run(end - half, end) + size * _TAIL)]
                # Lines of an odd number of words have one pair of halves only.
                use = np.where(n < min_words, 0, np.where(n % 2, 2, 4))
                parts.append((np.full(len(lines), doc_id), lines, n, mix(runs.run(start, end)), mix(again.run(start, end)),
                              use, np.stack(halves, axis=1)[np.arange(4) < use[:, None]]))
                waiting += len(lines)
                if waiting > _WAITING:
                    yield _line_batch(parts)
                    parts, waiting = [], 0
            if parts:
                yield _line_batch(parts)

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(cut, "doc_id long, line long, words long, content long, check long, halves array<long>")


def _line_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc_id, line, words, content, check, used, halves = map(np.concatenate, zip(*parts, strict=True))
    ends = np.concatenate(([0], np.cumsum(used))).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_id, "line": line, "words": words, "content": content.view(np.int64), "check": check.view(np.int64),
        "halves": pa.ListArray.from_arrays(ends, halves.view(np.int64))})


def _neighbourhood(line: str, head: bool, tail: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line and, per key, its side: 0 for the same length, 1 for the shorter and 2 for the longer line.

    A partner that shares the first half (``head``) differs in the rest, and
    one that shares the last half before it, so only words there are left out.
    """
    words = hashed_words(line.encode("utf-8", "surrogatepass"))[1]
    n, runs = len(words), _Runs(words)
    half = (n - 1) // 2
    places = np.arange(0 if tail else half, n if head else n - half)
    without, whole = runs.without_each()[places], runs.sums[-1:]
    salt = places.astype(np.uint64) + np.uint64(n << 32)
    size = np.array([n], np.uint64)
    keys = np.concatenate([mix(without + mix(salt + _SAME)), mix(without + (size - np.uint64(1)) * _GAP), mix(whole + size * _GAP)])
    return keys.view(np.int64), np.repeat(np.array([0, 2, 1], np.int8), [len(places), len(places), 1])


def _words(line: str) -> list[str]:
    return [w for w in re.split(f"[{BLANK}]+", line) if w]


def within_one_edit(left: list[str], right: list[str]) -> bool:
    """Whether one changed, added or missing word at most separates two lists of words."""
    if len(left) > len(right):
        left, right = right, left
    if len(right) - len(left) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(left, right)) if x != y), len(left))
    return left[same + (len(left) == len(right)):] == right[same + 1:]


def _similar_to_kept(keys: DataFrame, close: DataFrame) -> DataFrame:
    """(doc_id, line) of the lines within one edit of an earlier line that stays.

    ``keys`` holds the neighbourhoods of the lines in ``close``. The earliest
    line on the other side of a key stands for all of that side. A line stays
    if none of its neighbours comes earlier, and goes if one of those stays.
    Lines whose earlier neighbours go themselves are decided in further passes,
    over their own neighbourhoods only, without the lines that are gone.
    """
    place = F.struct("doc_id", "line")

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(_words(x), _words(y)) for x, y in zip(left, right, strict=True)])

    earlier = close.select(F.col("doc_id").alias("e_doc"), F.col("line").alias("e_line"), F.col("text").alias("e_text"))
    other = F.when(F.col("side") == 0, 0).otherwise(3 - F.col("side")).cast("byte")
    gone = None
    while True:
        earliest = keys.groupBy("key", "side").agg(F.min(place).alias("earlier")).withColumn("side", other)
        pairs = (keys.join(earliest, ["key", "side"]).where(F.col("earlier") < place)
                 .select("doc_id", "line", F.col("earlier.doc_id").alias("e_doc"), F.col("earlier.line").alias("e_line")).distinct())
        pairs = saved(pairs.join(close, ["doc_id", "line"]).join(earlier, ["e_doc", "e_line"])
                      .where(near("text", "e_text")).select("doc_id", "line", "e_doc", "e_line"), "similar-lines")
        follows = pairs.select("doc_id", "line").distinct()
        first = pairs.join(follows.toDF("e_doc", "e_line"), ["e_doc", "e_line"], "left_anti")
        going = saved(first.select("doc_id", "line").distinct(), "lines-going")
        gone = going if gone is None else gone.union(going)
        waiting = saved(follows.join(going, ["doc_id", "line"], "left_anti"), "lines-waiting")
        if waiting.isEmpty():
            return gone
        theirs = keys.join(waiting, ["doc_id", "line"]).select("key").distinct()
        keys = saved(keys.join(theirs, "key").join(going, ["doc_id", "line"], "left_anti"), "neighbourhoods-left")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line) of every line that repeats an earlier one.

    That is a line of the same words or, if both have at least ``min_words``,
    one within one edit of an earlier line that stays. Blank lines are no
    repeats. Lines are numbered from 0; earlier means a smaller (doc_id, line).
    """
    bound_batches(docs.sparkSession)
    place = F.struct("doc_id", "line")
    lines = saved(_lines(docs, min_words), "lines")
    different = saved(lines.groupBy("content", "check").agg(F.min(place).alias("place"), F.count("*").alias("n"),
                                                            F.first("halves").alias("halves")), "different-lines")
    copies = (lines.join(different.where("n > 1").select("content", "check", "place"), ["content", "check"])
              .where(place != F.col("place")).select("doc_id", "line"))
    halves = different.select("place", F.posexplode("halves").alias("at", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (halves.join(shared, "half").groupBy("place").agg(F.max(F.col("at") % 2 == 0).alias("head"), F.max(F.col("at") % 2 == 1).alias("tail"))
              .groupBy("place.doc_id").agg(F.collect_list(F.struct("place.line", "head", "tail")).alias("lines")))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, own["line"], text[own["line"]], own["head"], own["tail"]) for d, text, found in
                    zip(batch["doc_id"], batch["text"].str.split("\n"), batch["lines"], strict=True) for own in found if own["line"] < len(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "text", "head", "tail"])

    close = saved(docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
                  .mapInPandas(pick, "doc_id long, line long, text string, head boolean, tail boolean")
                  .dropDuplicates(["doc_id", "line"]), "close-lines")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                keys = [_neighbourhood(*line) for line in zip(part["text"], part["head"], part["tail"], strict=True)]
                times = [len(k) for k, _ in keys]
                yield pd.DataFrame({"key": np.concatenate([k for k, _ in keys]), "side": np.concatenate([s for _, s in keys]),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(), times), "line": np.repeat(part["line"].to_numpy(), times)})

    keys = saved(close.mapInPandas(spread, "key long, side byte, doc_id long, line long"), "neighbourhoods")
    edited = _similar_to_kept(keys, close.select("doc_id", "line", "text"))
    # A repeat of a line that goes for its likeness goes with it, as all but the earliest do anyway.
    return copies.union(edited).distinct()


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``lines_dropped``.

    The earliest of equal lines stays; a line of at least ``min_words`` words
    goes if one that stays is similar and earlier. Blank lines stay. All rows
    and other columns stay, whatever their names; only a column that is itself
    called ``lines_dropped`` is replaced. A text of repeats only becomes empty.
    Null and empty texts and rows without an id stay as they are. Rows that
    share an id count as one document. Texts of any length are read whole.
    """
    dropped = saved(repeated_lines(docs, min_words), "repeated-lines")
    by_doc = dropped.groupBy("doc_id").agg(F.collect_list("line").alias("gone"))

    @F.pandas_udf("string")
    def rest(text: pd.Series, gone: pd.Series) -> pd.Series:
        out = []
        for t, g in zip(text, gone, strict=True):
            drop = set(g)
            out.append("\n".join(line for k, line in enumerate(t.split("\n")) if k not in drop))
        return pd.Series(out)

    columns = [c for c in docs.columns if c.lower() != "lines_dropped"]
    joined = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").cast("long")).join(by_doc, "doc_id", "left")
    hit = F.col("gone").isNotNull() & F.col("row.text").isNotNull()
    cut = rest(F.when(hit, F.col("row.text")).otherwise(""), F.coalesce("gone", F.array().cast("array<long>")))
    text = F.when(hit, cut).otherwise(F.col("row.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("lines_dropped"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return without_repeated_lines(table(spark, folder, "documents"))
