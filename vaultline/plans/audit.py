"""Checks that a loaded vault fits together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.loading import Vault


def orphans(vault: Vault) -> DataFrame:
    """Rows without a parent, per table and key column.

    The parent of a key column is the hub or link that has it as its own key;
    every other target with that column is a child. Both follow from the
    target declarations, so a new target is checked without being listed here.
    Pairs without orphans have zeros. Each child is read once, its keys are
    counted before they are shuffled, and one join finds all parents.
    """
    held = [t for t in vault.targets if vault.store.loads(t.name)]
    parents = {t.hk: t.name for t in held if t.kind in ("hub", "link")}
    pairs = [(t.name, key, parents[key]) for t in held for key in t.hash_keys if parents.get(key, t.name) != t.name]
    listed = vault.spark.createDataFrame(pairs, "child string, key_column string, parent string")
    if not pairs:
        return listed.selectExpr("*", "0L AS rows", "0L AS orphan_rows", "0L AS orphan_keys")
    counted = []
    for child in sorted({c for c, *_ in pairs}):
        keys = [key for c, key, _ in pairs if c == child]
        each = F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("key")) for k in keys]))
        counted.append(vault.store.read(child).select(each.alias("k")).groupBy("k.key_column", "k.key")
                       .agg(F.count("*").alias("n")).withColumn("child", F.lit(child)))
    known = [vault.store.read(name).select(F.lit(key).alias("key_column"), F.col(key).alias("key")).distinct()
             for key, name in parents.items()]
    found = reduce(DataFrame.unionByName, counted).join(
        reduce(DataFrame.unionByName, known).withColumn("known", F.lit(True)), ["key_column", "key"], "left")
    orphan = F.col("known").isNull()
    sums = found.groupBy("child", "key_column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("rows", "orphan_rows", "orphan_keys")}
    return listed.join(sums, ["child", "key_column"], "left").select("child", "key_column", "parent", *[v.alias(k) for k, v in zero.items()])
