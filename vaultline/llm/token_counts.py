"""How many tokens a corpus holds, for every context limit at once.

Documents are aggregated by encoded length. That exact histogram is small, and
sums over its tail answer totals, quantiles and truncated totals for any limit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import bound_batches, saved, table
from vaultline.llm.tokens import byte_encoder

#: Lengths per block of the tail sums.
_BLOCK = 1024


def encoded_lengths(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token count of each text, as one column ``tokens``; null and empty texts have 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(ranks_file).encode_to_numpy
        for batch in batches:
            yield pd.DataFrame({"tokens": [len(encode(t, disallowed_special=())) if t else 0 for t in batch["text"]]})

    bound_batches(docs.sparkSession)
    return docs.select("text").mapInPandas(count, "tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals at every context limit from one row per document (``tokens``).

    One row per length that occurs, read as a context limit:
    ``documents`` of exactly that length, ``documents_within`` the limit,
    ``quantile`` (their share), ``tokens_within`` (tokens of those documents)
    and ``tokens_truncated`` (all documents, each cut at the limit). An empty
    table gives no rows; null lengths count as 0. Between two listed limits
    the truncated total grows by one token per longer document.
    """
    counts = saved(lengths.groupBy(F.coalesce("tokens", F.lit(0)).alias("context_limit"))
                   .agg(F.count("*").alias("documents")), "length-histogram")
    counts = counts.withColumn("block", F.floor(F.col("context_limit") / _BLOCK))
    tokens = F.col("context_limit") * F.col("documents")
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t")).select(
        "block", F.coalesce(F.sum("n").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("n").over(Window.partitionBy()).alias("all_documents"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_documents") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    beyond = F.col("later_tokens") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    return (counts.join(blocks, "block")
            .withColumns({"longer": longer, "beyond": beyond})
            .select("context_limit", "documents",
                    (F.col("all_documents") - F.col("longer")).alias("documents_within"),
                    (1 - F.col("longer") / F.col("all_documents")).alias("quantile"),
                    (F.col("all_tokens") - F.col("beyond")).alias("tokens_within"),
                    (F.col("all_tokens") - F.col("beyond") + F.col("longer") * F.col("context_limit"))
                    .alias("tokens_truncated")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents at every context limit, for a byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(encoded_lengths(table(spark, folder, "documents"), ranks))
