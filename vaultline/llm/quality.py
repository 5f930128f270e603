"""Text quality by a sparse ensemble of rules.

A random forest over text statistics proposes rules: each path from a root is
a conjunction of comparisons. A logistic regression with an L1 penalty keeps
the few that matter, and the kept rules become one Spark column expression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import BLANK, held_out, labelled_sample, saved, table
from vaultline.llm.trees import path_rules, trees

#: Labelled documents that the rules are learnt from, at most.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
STATISTICS = ["log_chars", "word_length", "upper_share", "symbol_share", "digit_share", "distinct_words", "distinct_lines", "longest_word"]


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the statistics of each whole text; an empty text has 0 everywhere."""

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, text.alias("text"), F.split(text, f"[{BLANK}]+").alias("words"), F.split(text, "\n").alias("lines"))
    chars = F.length("text")
    rest = F.regexp_replace("text", r"[\p{Ll}\s.,]+", "")  # what plain lower-case prose does not hold
    rows = rows.select(*keep, chars.alias("chars"), F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
                       F.size(F.array_distinct("words")).alias("d_words"), F.size(F.array_distinct("lines")).alias("d_lines"),
                       F.array_max(F.transform("words", F.length)).alias("longest"), rest.alias("rest"))
    return rows.select(*keep, F.log1p("chars").alias("log_chars"), share(F.col("chars"), F.col("n_words")).alias("word_length"),
                       share(F.length(F.regexp_replace("rest", r"\P{Lu}+", "")), F.col("chars")).alias("upper_share"),
                       share(F.length(F.regexp_replace("rest", r"[\p{L}\p{N}]+", "")), F.col("chars")).alias("symbol_share"),
                       share(F.length(F.regexp_replace("rest", r"\P{N}+", "")), F.col("chars")).alias("digit_share"),
                       share(F.col("d_words"), F.col("n_words")).alias("distinct_words"),
                       share(F.col("d_lines"), F.col("n_lines")).alias("distinct_lines"), F.col("longest").cast("double").alias("longest_word"))


def learn_rules(sample: DataFrame) -> tuple[float, dict[str, float]]:
    """Intercept and weight per rule from rows with the statistics and a 0/1 ``label``.

    With one class only the rules are empty and the intercept says which.
    """
    seen = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(seen) < 2:
        return (3.0 if 1 in seen else -3.0 if seen else 0.0), {}
    rows = sample.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    forest = RandomForestClassifier(numTrees=20, maxDepth=4, minInstancesPerNode=5, subsamplingRate=0.7, seed=7).fit(rows)
    rules = sorted({rule for tree in trees(forest) for rule in path_rules(tree, STATISTICS)})
    if not rules:
        return 0.0, {}
    met = saved(rows.select("label", *[F.expr(f"CAST({r} AS DOUBLE)").alias(f"r{i}") for i, r in enumerate(rules)]), "rules")
    met = met.select("label", array_to_vector(F.array(*[f"r{i}" for i in range(len(rules))])).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=0.002, maxIter=60, standardization=False).fit(met)
    return fit.intercept, {rule: w for rule, w in zip(rules, fit.coefficients.toArray().tolist(), strict=True) if abs(w) > 1e-6}


def quality_scores(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The probability that each text is of good quality.

    ``labels`` (doc_id, quality) marks some of ``docs`` (doc_id, text). Returns
    doc_id, ``held_out`` (never learnt from), ``score`` and ``predicted``. Null
    texts are scored as empty ones, repeated rows alike.
    """
    statistics = saved(text_statistics(docs, "doc_id"), "text-statistics")
    sample = saved(labelled_sample(labels, "quality", training_documents).join(statistics, "doc_id"), "quality-sample")
    intercept, rules = learn_rules(sample)
    total = " + ".join([f"{intercept!r}D", *(f"IF({rule}, {w!r}D, 0D)" for rule, w in rules.items())])
    return (statistics.select("doc_id", held_out("doc_id").alias("held_out"), F.expr(f"1 / (1 + EXP(-({total})))").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the ``labels`` table."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
