"""Near-duplicate documents by ProbMinHash signatures over weighted word shingles.

A shingle is five words, weighted by how often it occurs in the text. Shingles
arrive as Poisson processes with rates in proportion to their weights; each
register of a signature keeps the shingle that arrives first. Two signatures
agree in a register with the probability Jaccard similarity of the texts.
Arrivals are drawn only up to the time by which all registers are full.
Texts that repeat shingles get a second signature with equal weights, under
which a passage repeated in one copy only does not part it from the others.
Signatures are cut into bands; texts that agree in a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, saved, table
from vaultline.llm.components import connected_components
from vaultline.llm.hashing import mix, shingles

#: 26 bands of 5 registers find a pair of similarity 0.8 with probability 0.99997.
BANDS, ROWS = 26, 5
SIMILARITY = 0.8
_STEP = np.uint64(0x632BE59BD9B4E019)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The first-arriving element of each register."""
    rates = weights / weights.sum()
    horizon = registers * (np.log(registers) + 2.0)
    while True:
        times, owners, slots = [], elements, []
        clock, alive, found = np.zeros(len(elements)), rates, []
        event = np.zeros(1, np.uint64)
        while len(owners):
            event += _STEP
            draw = mix(owners + event)
            clock = clock - np.log((draw >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / alive
            early = clock <= horizon
            clock, owners, alive = clock[early], owners[early], alive[early]
            times.append(clock)
            found.append(owners)
            slots.append(mix(draw[early] + np.uint64(7)) % np.uint64(registers))
        when, who, where = np.concatenate(times), np.concatenate(found), np.concatenate(slots).astype(np.int64)
        late_first = np.argsort(-when, kind="stable")
        result, filled = np.zeros(registers, np.uint64), np.zeros(registers, bool)
        result[where[late_first]] = who[late_first]  # the earliest is written last
        filled[where] = True
        if filled.all():
            return result
        horizon *= 2


def band_keys(text: str | None) -> tuple[int, list[int]] | None:
    """A hash of the weighted shingle set and one key per band; None for a text without words.

    A text that repeats shingles has the keys of two signatures: by weight, and
    by equal weights as texts without repeats have them.
    """
    elements, counts = np.unique(shingles(text), return_counts=True)
    if not len(elements):
        return None
    whole = mix(elements + counts.astype(np.uint64) * _STEP).sum(dtype=np.uint64)
    found = []
    for weights in [counts] if counts.max() == 1 else [counts, np.ones(len(elements))]:
        bands = signature(elements, weights.astype(float), BANDS * ROWS).reshape(BANDS, ROWS)
        keys = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = mix(keys * _STEP + bands[:, k])
        found += keys.view(np.int64).tolist()
    return int(whole.view(np.int64)), found


def _signed(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [band_keys(t) or (None, None) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "content": pd.array([k[0] for k in keys], "Int64"), "bands": [k[1] for k in keys]})

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, content long, bands array<long>")


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets of shingles."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / max(1, len(left) + len(right) - both)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) >= SIMILARITY
                          for x, y in zip(left, right, strict=True)])

    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(a, "a").join(b, "b").where(similar("left", "right")).select("a", "b")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": [np.unique(shingles(t)).tobytes() for t in batch["text"]]})

    chosen = docs.select("doc_id", "text").join(wanted.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    return chosen.dropDuplicates(["doc_id"]).mapInPandas(cut, "node long, shingles binary")


def _shingle_rows(sets: DataFrame) -> DataFrame:
    """One row per text and shingle, with the columns of ``sets`` and the text's number of shingles ``size``."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                part = batch.iloc[at : at + 50]
                found = [np.frombuffer(x, np.int64) for x in part["shingles"]]
                sizes = np.array([len(x) for x in found])
                rows = part.drop(columns="shingles").assign(size=sizes)
                yield rows.loc[rows.index.repeat(sizes)].assign(shingle=np.concatenate(found))

    others = sets.drop("shingles")
    return sets.select(*others.columns, "shingles").mapInPandas(
        unpack, others.schema.add("size", "long").add("shingle", "long"))


def _open_pairs(texts: DataFrame) -> DataFrame:
    """Pairs of texts (node, component, shingles) of different components that may still be similar.

    Similar texts of n and m shingles share 4/9 (n + m) of them. So whichever
    n - 4/9 (n + m) + 1 shingles are taken from the first, the second holds one
    of them. The rarest are taken: copies with changes of their own then only
    meet those that share a change, not their whole group. Of two components
    the smaller one looks for texts in the larger.
    """
    share, step = SIMILARITY / (1 + SIMILARITY), np.log(1.05)
    weight = texts.groupBy("component").agg(F.struct(F.count("*").alias("n"), "component").alias("weight"))
    rows = saved(_shingle_rows(texts.join(weight, "component").select("node", "weight", "shingles")), "shingle-rows")
    spread = (rows.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("weight").alias("least"), F.max("weight").alias("most"))
              .where("least <> most").select("shingle", "texts", "most"))
    # Shingles of one component only are the rarest: they come first and find nothing.
    common = saved(rows.join(spread, "shingle"), "common-shingles")
    of_text = Window.partitionBy("node")
    before = F.col("size") - F.count("*").over(of_text) + F.row_number().over(of_text.orderBy("texts", "shingle")) - 1
    longest = (F.col("size") - F.col("before")) / share - F.col("size") + 1e-6
    shortest = F.col("size") * SIMILARITY - 1e-6

    def band(size):
        return F.floor(F.log(F.greatest(size, F.lit(1.0))) / step)

    probes = (common.withColumn("before", before).withColumns({"longest": longest, "shortest": shortest})
              .where("longest >= shortest AND weight < most")
              .select("shingle", F.col("node").alias("x"), F.col("weight").alias("of_x"), "longest", "shortest",
                      F.explode(F.sequence(band(F.col("shortest")), band(F.col("longest")))).alias("band")))
    held = common.select("shingle", "node", "weight", "size", band(F.col("size").cast("double")).alias("band"))
    return (probes.join(held, ["shingle", "band"]).where("of_x < weight AND size BETWEEN shortest AND longest")
            .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text).

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is a connected group of linked texts.
    Returns ``doc_id``, ``class_id`` (its smallest id), ``class_size`` and
    ``kept`` (the row stands for its class). Texts without words and rows
    without an id are classes of their own. A repeated id counts once per row,
    and its rows are all kept or all dropped.

    Members of a band bucket are first compared with its most central one only,
    the text that meets most others in all its buckets. Buckets of copies
    settle by that. Texts of buckets that still hold several classes are then
    looked up by their rarest shingles (see ``_open_pairs``), so a bucket's
    pairs are never all listed, and no link is lost.
    """
    bound_batches(docs.sparkSession)
    signed = saved(_signed(docs), "signatures")
    texts = signed.where("doc_id IS NOT NULL AND content IS NOT NULL")
    nodes = texts.groupBy("content").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = nodes.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(buckets.join(shared, "bucket"), "buckets")
    sets = saved(_shingle_sets(docs, members.select("node").distinct()), "shingle-sets")
    met = members.join(members.groupBy("node").agg(F.sum("n").alias("met")), "node")
    centres = met.groupBy("bucket").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("centre"))
    tested = (members.join(centres, "bucket").where("node <> centre")
              .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct())
    links = saved(_linked(tested, sets), "links")
    classes = saved(connected_components(links), "classes")
    of = members.join(classes, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = of.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_ = of.join(mixed.select("bucket"), "bucket").select("node", "component").distinct()
    found = saved(_linked(_open_pairs(open_.join(sets, "node")), sets), "links")
    if not found.isEmpty():
        classes = saved(connected_components(links.union(found)), "classes")
    known = texts.select("content").distinct().join(nodes.select("content", "node"), "content")
    class_of = known.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("class_id"))
    rows = (signed.join(class_of, "content", "left")
            .withColumn("class_id", F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("class_id", "doc_id"))))
    sizes = rows.where("class_id IS NOT NULL").groupBy("class_id").agg(F.count("*").alias("class_size"))
    return (rows.select("doc_id", "class_id").join(sizes, "class_id", "left")
            .select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
                    F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
