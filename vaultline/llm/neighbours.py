"""Approximate nearest neighbours by cross-polytope hashing.

Three rounds of random sign flips and a fast Hadamard transform rotate each
unit vector; its bucket is the signed axis it then lies closest to. Every
vector is filed under one bucket in each of several tables. A query visits the
buckets of its nearest axes in each table and ranks what it finds there by the
exact inner product of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import saved, table

#: 8 tables and 32 probes find over 90 % of the 20 nearest even among a few hundred scattered vectors.
TABLES, PROBES = 8, 32
#: Vectors or queries that meet in one task at a time.
PART = 5000


def _hadamard(x: np.ndarray) -> np.ndarray:
    size, width = x.shape[1], 1
    while width < size:
        halves = x.reshape(len(x), -1, 2, width)
        x = np.concatenate([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(x), size)
        width *= 2
    return x / np.sqrt(size)


def axis_scores(units: np.ndarray, table_no: int) -> np.ndarray:
    """How close each row lies to each signed axis after the rotation of a table."""
    signs = np.random.default_rng(table_no).choice([-1.0, 1.0], (3, units.shape[1]))
    for flip in signs:
        units = _hadamard(units * flip)
    return np.concatenate([units, -units], axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The directions of the rows, padded with zeros to a power of two.

    Stored vectors are filed by direction, each length on its own scale. On one
    scale for all, a single long vector would push the others out of the
    buckets that queries visit.
    """
    out = np.zeros((len(vectors), 1 << vectors.shape[1].bit_length()))
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    out[:, : vectors.shape[1]] = scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
    return out


def _filed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """Each vector once per table and visited bucket; ``probes`` None visits all."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for size, batch in whole.groupby(whole["vector"].str.len()):
                for at in range(0, len(batch), 2000):
                    part = batch.iloc[at : at + 2000]
                    data = np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1)
                    units = _units(data)
                    for t in range(tables):
                        scores = axis_scores(units, t)
                        count = min(probes or scores.shape[1], scores.shape[1])
                        axes = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                        yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), count), "vector": np.repeat(part["vector"].to_numpy(), count),
                                            "size": int(size), "table_no": t, "axis": axes.ravel()})

    return vectors.mapInPandas(file, "id long, vector binary, size int, table_no int, axis int")


def _best(k: int):
    def best(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(stored):
            ids, have = stored["id"].to_numpy(), np.frombuffer(b"".join(stored["vector"]), np.float64).reshape(len(stored), -1)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                asked = np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1)
                for query, vector, scores in zip(part["id"], asked, asked @ have.T, strict=True):
                    keep = np.flatnonzero(ids != query)
                    if len(keep) > k:  # with all that tie for the last place, give or take rounding
                        near = scores[keep]
                        last = np.partition(near, len(near) - k)[len(near) - k]
                        keep = keep[near >= last - 1e-9 * max(1.0, abs(last))]
                    exact = (have[keep] * vector).sum(axis=1)
                    order = np.lexsort((ids[keep], -exact))[:k]
                    found.append((np.full(len(order), query), ids[keep][order], exact[order]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return best


def _search(queries: DataFrame, stored: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    """The best ``k`` of each query in each bucket it visits."""
    key = ["size", "table_no", "axis"]
    filed, asked = saved(_filed(stored, tables, 1), "filed"), saved(_filed(queries, tables, probes), "asked")
    # A full bucket becomes a grid: each part of its vectors meets each part of its queries.
    grid = (filed.groupBy(key).agg(F.ceil(F.count("*") / PART).alias("rows"))
            .join(asked.groupBy(key).agg(F.ceil(F.count("*") / PART).alias("columns")), key))
    row, column = F.pmod(F.xxhash64("id"), F.col("rows")), F.pmod(F.xxhash64("id"), F.col("columns"))
    left = asked.join(grid, key).select("id", "vector", *key, column.alias("c"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("r"))
    right = filed.join(grid, key).select("id", "vector", *key, row.alias("r"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("c"))
    cell = [*key, "r", "c"]
    return (left.groupBy(cell).cogroup(right.groupBy(cell))
            .applyInPandas(_best(k), "query_id long, vec_id long, score double").distinct())


def nearest(vectors: DataFrame, is_query: str, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` stored vectors with the largest inner product found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is the SQL
    condition that makes a row a query too. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, ties going to the smaller id. A query never
    finds its own id. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without an id; of rows that share an
    id, the first by content counts. Vectors are compared with those of as many
    components. Queries that found fewer than ``k`` visit every bucket.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(value, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: np.asarray(v, np.float64).tobytes())

    rows = saved(vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), value.alias("value"))
                 .groupBy("id").agg(F.min("value").alias("value")).select("id", packed("value").alias("vector"), F.size("value").alias("size")), "vectors")
    stored = rows.select("id", "vector")
    queries = rows.where(F.expr(is_query.replace("vec_id", "id"))).select("id", "vector", "size")
    found = saved(_search(queries.drop("size"), stored, k, tables, probes), "found")
    others = rows.groupBy("size").agg((F.count("*") - 1).alias("others"))
    counts = found.groupBy(F.col("query_id").alias("id")).agg(F.count_distinct("vec_id").alias("n"))
    short = saved(queries.join(others, "size").join(counts, "id", "left")
                  .where(F.coalesce("n", F.lit(0)) < F.least(F.lit(k), "others")).select("id", "vector"), "short")
    if not short.isEmpty():
        found = found.union(_search(short, stored, k, 1, None)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0")
