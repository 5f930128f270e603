"""Toxicity of texts, found also where words were disguised.

A noisy channel explains odd spellings: letters replaced by digits or signs,
repeated, or spaced out. The Viterbi algorithm finds the most likely letters
behind each odd spelling under a character model of the whole corpus. The
restored text is scored by the words, and beginnings of words, that mark
labelled toxic documents. Those words are also found where several words were
spaced out together and nothing shows where one ends.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, held_out, labelled_sample, saved, table
from vaultline.llm.hashing import shingles

#: Labelled documents that the terms are learnt from, at most.
TRAINING_DOCUMENTS = 20_000
#: Terms kept, at most.
TERMS = 2_000
PREFIXES = (4, 5, 6)
#: Longer runs without a blank are no disguised words. Spaced letters may go on for any length.
LONGEST_WORD = 40

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100)))
_CODE = np.zeros(256, np.int64)
_CODE[[ord(c) for c in LETTERS]] = range(1, len(LETTERS) + 1)
_SIZE = 64  # letters and the word end, rounded up

#: What a sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il",
              "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
#: Each letter with the signs that may stand for it.
_SPELT = {x: x + "".join(c for c, letters in STANDS_FOR.items() if x in letters) for x in LETTERS}
_L, _S = "a-zß-ÿ", r"0134578@$!|+(€*9"
ODD = re.compile(rf"[{_L}][{_S}]{{1,3}}[{_L}]|(?<!\S)[{_S}]{{1,2}}[{_L}]|([{_L}])\1\1|"
                 rf"(?P<spaced>(?<!\S)(?=(?:[{_S}][ ._-])*[{_L}])[{_L}{_S}](?:[ ._-][{_L}{_S}]){{3,}}(?!\w))")
_WORD = re.compile(f"[{_L}]+")


def letter_statistics(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each pair of letters in the whole corpus.

    The table is as large as the alphabet allows, whatever the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
                codes = np.concatenate(([0], _CODE[np.where(points < 256, points, 0)], [0]))
                np.add.at(total, (codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:], 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"code": seen, "n": total[seen]})

    rows = docs.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    table_ = np.zeros(_SIZE**3)
    for r in rows:
        table_[r["code"]] = r["n"]
    return table_.reshape(_SIZE, _SIZE, _SIZE)


class Restorer:
    """Finds the letters behind odd spellings."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0)
        single = pairs.sum(axis=0) + 1.0
        backed = (pairs + 5 * single / single.sum()) / (pairs.sum(axis=1, keepdims=True) + 5)
        self.__setstate__((-np.log((counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32), []))

    def __getstate__(self) -> tuple[np.ndarray, list[str]]:
        return self.cost, self.known

    def __setstate__(self, state: tuple[np.ndarray, list[str]]) -> None:
        self.cost, self.word = state[0], lru_cache(100_000)(self._word)
        self.know(state[1])

    def know(self, words: Iterable[str]) -> None:
        """Look for these words in spaced-out text, longer ones first."""
        self.known = sorted(words, key=lambda w: (-len(w), w))
        spelt = ("".join(f"[{re.escape(_SPELT[x])}]" for x in w) for w in self.known)
        self.pattern = re.compile("|".join(spelt) or "(?!)")

    def _word(self, odd: str) -> str:
        """The cheapest path through the lattice of possible letters of one odd spelling.

        A character is its own letter, a letter it stands for, or one too many
        of a run of three or more. Blanks and other separators stand for nothing.
        """
        ending = odd[len(odd.rstrip("!?.,;:")):]
        odd = odd.removesuffix(ending)
        paths = {(0, 0): (0.0, "")}
        for at, c in enumerate(odd):
            run = c * 3 in odd[max(0, at - 2) : at + 3]
            following: dict[tuple[int, int], tuple[float, str]] = {}
            own = int(_CODE[ord(c)]) if ord(c) < 256 else 0
            for (a, b), (cost, text) in paths.items():
                options = [(own, c, 0.0)] if own else [(int(_CODE[ord(x)]), x, 1.0) for x in STANDS_FOR.get(c, "")]
                steps = [((b, k), cost + extra + self.cost[a, b, k], text + x) for k, x, extra in options]
                if not options or own == b and run:
                    steps.append(((a, b), cost + 2.0, text))
                for state, total, spelled in steps:
                    if state not in following or total < following[state][0]:
                        following[state] = (total, spelled)
            paths = following
        return min((cost + self.cost[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1] + ending

    def spaced(self, run: str) -> str:
        """The words behind letters and signs that stand apart, such as ``y 0 u a n d m e``.

        Known words become words of their own wherever they stand; what lies
        between them is restored piece by piece.
        """
        letters, out, done = run[::2], [], 0
        for match in [*self.pattern.finditer(letters), None]:
            start, end = match.span() if match else (len(letters), len(letters))
            out += [self.word(letters[at : min(at + LONGEST_WORD, start)]) for at in range(done, start, LONGEST_WORD)]
            if match:
                out.append(next(w for w in self.known if len(w) == end - start and all(c in _SPELT[x] for c, x in zip(match[0], w))))
            done = end
        return " ".join(out)

    def text(self, text: str) -> str:
        """Lower-case text with every odd spelling restored."""
        text = text.lower()
        out, done = [], 0
        for match in ODD.finditer(text):
            start, end = match.span()
            if start < done:
                continue
            if match["spaced"]:
                out += [text[done:start], self.spaced(match["spaced"])]
                done = end
                continue
            while start > done and not text[start - 1].isspace() and end - start <= LONGEST_WORD:
                start -= 1
            while end < len(text) and not text[end].isspace() and end - start <= LONGEST_WORD:
                end += 1
            if end - start <= LONGEST_WORD:
                out += [text[done:start], self.word(text[start:end])]
                done = end
        return "".join([*out, text[done:]])


def _terms(word: str) -> list[str]:
    """A word as a whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def learn_terms(sample: DataFrame, restorer: Restorer) -> dict[str, float]:
    """Weight of each term that marks toxic texts, from (text, label).

    A term counts once per document, and near copies of a document count as
    one. Terms are kept if their lean to toxic texts is beyond chance among so
    many terms.
    """

    def key(texts: pd.Series) -> pd.Series:
        return pd.Series([int(s.min().view(np.int64)) if len(s := shingles(t)) else 0 for t in texts])

    sample = saved(sample.withColumn("copy", F.pandas_udf(key, "long")("text")).dropDuplicates(["copy", "label"]).drop("copy"), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for label, part in ((k, g.iloc[at : at + 200]) for b in batches for k, g in b.groupby("label") for at in range(0, len(g), 200)):
            found = Counter(t for text in part["text"] for t in {t for w in set(_WORD.findall(restorer.text(text))) for t in _terms(w)})
            yield pd.DataFrame({"term": list(found), "label": int(label), "n": list(found.values())})

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    counts = (sample.mapInPandas(count, "term string, label int, n long").groupBy("term")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("t"),
                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("c")))
    counts = saved(counts, "terms")
    share, n = toxic / (toxic + clean), F.col("t") + F.col("c")
    lean = (F.col("t") * F.log(F.col("t") / n / share)
            + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / n / (1 - share))).otherwise(0))
    kept = (counts.where((F.col("t") > 1) & (F.col("t") / n > max(0.8, share))).withColumn("lean", lean)
            .where(F.col("lean") > math.log(counts.count()) - 4).orderBy(F.desc("lean"), "term").limit(TERMS).collect())
    return {r["term"]: math.log((r["t"] + 0.5) / (toxic + 1)) - math.log((r["c"] + 0.5) / (clean + 1)) for r in kept}


def _evidence(text: str, restorer: Restorer, terms: dict[str, float], heads: set[str]) -> float:
    """Summed weight of the different marked words of a text."""
    words = {w for w in _WORD.findall(restorer.text(text)) if w[:4] in heads}
    return sum(max((terms.get(t, 0.0) for t in _terms(w)), default=0.0) for w in words)


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, drawn slightly towards a plain one.

    Newton steps are halved until they lower the loss: whole steps can run away
    where the evidence separates the labels almost perfectly.
    """
    x, prior = np.stack([evidence, np.ones(len(evidence))], axis=1), np.array([1.0, -3.0])

    def loss(w: np.ndarray) -> float:
        margin = x @ w
        return float((np.logaddexp(0, margin) - labels * margin).sum() + 0.05 * ((w - prior) ** 2).sum())

    w = prior
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (w - prior)
        step, now = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope), loss(w)
        while loss(w - step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        w = w - step
    return float(max(w[0], 1e-3)), float(w[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The probability that each text is toxic.

    ``labels`` (doc_id, toxic) marks some of ``docs`` (doc_id, text). Returns
    doc_id, ``held_out`` (never learnt from), ``score`` and ``predicted``. Null
    texts are scored as empty ones and repeated rows alike; without labels of
    both kinds no term is known and every score is low.
    """
    bound_batches(docs.sparkSession)
    restorer = Restorer(letter_statistics(docs))
    sample = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                   .join(labelled_sample(labels, "toxic", training_documents), "doc_id").select("text", "label"), "labelled-texts")
    terms = learn_terms(sample, restorer)
    heads = {t.rstrip("$")[:4] for t in terms}
    restorer.know(t[:-1] for t in terms if t.endswith("$") and len(t) > min(PREFIXES))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([_evidence(t or "", restorer, terms, heads) for t in texts])

    fit = sample.select(evidence("text").alias("e"), "label").toPandas()
    slope, offset = _calibrate(fit["e"].to_numpy(float), fit["label"].to_numpy(float)) if terms else (1.0, -3.0)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        (1 / (1 + F.exp(-(evidence("text") * slope + offset)))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the ``labels`` table."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
