"""Reading the corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.sources.scratch import new_workspace

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANK = r"\x20\x09-\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python workers at most ``rows`` at a time, so whole long texts fit beside the executor's heap."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps read the written rows, so an executor lost afterwards costs
    only its running tasks and random or expensive steps run once.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is reserved for measuring accuracy: one in five by its id."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled ids to learn from at most, as (doc_id, label).

    Held-out documents never take part. The sample is drawn by a hash of the
    id, so reruns learn from the same rows.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id")).dropDuplicates(["doc_id"]))
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
