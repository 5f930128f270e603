"""Top row per key, the one ranking primitive every loader and view uses.

``row_number() == 1`` over a key-partitioned window is planned by Spark as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
a key that holds a large share of the rows is reduced to one row per input
partition before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__vault_rank"


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys form one group."""
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_after_each_load(
    history: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    load_column: str,
    batches: Sequence[int],
    batch_column: str = "batch_no",
) -> DataFrame:
    """For every batch ``b``, the latest row per key among the rows of loads up to ``b``.

    One pass over the history instead of one ranking per batch: the best row
    of each (key, load) is ranked within its key, a running ``min_by`` over
    the loads in order carries the best row seen so far, and each (key, load)
    state is repeated for the batches until the key's next load. Batches
    before a key's first load have no row for it.
    """
    cols = [c for c in history.columns if c != load_column]
    per_load = top_per_key(history, [*keys, load_column], order)
    by_key = Window.partitionBy(*[F.col(k) for k in keys])
    ranked = per_load.withColumn("__vault_order", F.dense_rank().over(by_key.orderBy(*order)))
    running = by_key.orderBy(F.col(load_column)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("__vault_order")).over(running)
    last = max(batches)
    following = F.lead(F.col(load_column)).over(by_key.orderBy(F.col(load_column)))
    states = ranked.select(
        F.col(load_column).alias("__from"),
        F.coalesce(following - F.lit(1), F.lit(last)).alias("__to"),
        best.alias("__row"),
    )
    covered = states.withColumn(batch_column, F.explode(F.sequence(F.col("__from"), F.col("__to"))))
    covered = covered.filter(F.col(batch_column).isin(list(batches)))
    return covered.select(F.col(batch_column).cast("int").alias(batch_column), "__row.*")
