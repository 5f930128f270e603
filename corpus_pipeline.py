"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote as Parquet:

1. ``toxicity``: toxic documents go.
2. ``line_dedup``: lines that repeat an earlier line go, and documents left without any.
3. ``near_dedup``: one document of each group of near duplicates stays.
4. ``mixing``: documents are repeated or left out until the sources have their target sizes.
5. ``packing``: what is left is cut and packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import BLANK, saved, table
from vaultline.llm.line_dedup import without_repeated_lines
from vaultline.llm.mixing import mix, source_targets, word_sizes
from vaultline.llm.near_dups import near_duplicates
from vaultline.llm.packing import pack
from vaultline.llm.toxicity import toxicity_scores


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as ``row``, beside a ``doc_id`` that no row lacks and the given columns.

    The whole row travels in one column, so no name of the caller's can clash.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", *columns)
    # Counting down from far below zero keeps clear of the ids in use.
    own = F.lit(-(1 << 62)) - F.monotonically_increasing_id()
    unnamed = saved(rows.where("doc_id IS NULL").withColumn("doc_id", own), "unnamed")
    return rows.where("doc_id IS NOT NULL").unionByName(unnamed)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic; rows without an id or text are scored too."""
    rows = keyed(docs, "text")
    scores = toxicity_scores(rows, table(spark, sf_dir, "labels"))
    toxic = scores.where("predicted = 1").select("doc_id").distinct()
    return rows.join(toxic, "doc_id", "left_anti").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; a document of nothing but repeats goes."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    rest = without_repeated_lines(rows).where(f"lines_dropped = 0 OR NOT text RLIKE r'^[{BLANK}]*$'")
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("lines_dropped") > 0, length).otherwise(F.col("row.n_chars"))
    return rest.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate class."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = keyed(docs, "text", "source")
    sizes = saved(word_sizes(rows), "sizes")
    copies = mix(sizes, saved(source_targets(sizes), "targets")).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(copies, "doc_id").select("row", repeated.alias("copy")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document with their seats in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
