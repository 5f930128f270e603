"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet
the targets, the mix takes those closest in entropy to taking every document
once. They are an exponential tilt ``exp(b * length)``, cut off at the most
copies a document may have: a source that must grow repeats its longer
documents, one that must shrink gives those up first. Newton's method finds the
coefficient of every source on the convex dual; each iteration is one
aggregation over the histogram of document lengths. Rates are then rounded to
whole copies so that the words taken add up to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import BLANK, saved, table

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
_ITERATIONS = 12
_BINS = 2048


def word_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words per document, 0 for null and empty texts."""
    words = F.regexp_count("text", F.lit(f"[^{BLANK}]+"))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): all words shared out by weight, at most ``cap`` times a source.

    Sources in code-point order, null last, take the weights in turn. What a
    capped source cannot take goes to the others by weight. Sorted by how soon
    they hit the cap, the capped sources come first, so one running sum finds
    the common level of the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    most = cap * F.col("source_size")
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    capped = F.col("weight") * F.col("level") >= most
    shared = F.max(F.when(~capped, F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.when(capped, most.cast("double"))
                       .otherwise(F.col("weight") * shared).alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """``targets`` with the tilt ``b`` and mean length of each source that has words.

    Solves, per source, sum(rate * size) = target for
    rate = least(cap, exp(b * size / mean)).
    """
    lengths = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    means = lengths.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least"))
    # With this b even the shortest document has the rate of the whole source, so the solution lies between it and 0.
    far = F.ln(F.col("target") / F.col("source_size")) * F.col("mean") / F.col("least")
    everything = F.col("target") >= cap * F.col("source_size") * (1 - 1e-9)
    state = saved(targets.join(means, targets["source"].eqNullSafe(means["source"])).drop(means["source"])
                  .withColumns({"low": F.when(everything, far).otherwise(F.least(far, F.lit(0.0))), "high": F.greatest(far, F.lit(0.0)),
                                "b": F.when(everything, far).otherwise(0.0)}).drop("least"), "tilt")
    for _ in range(_ITERATIONS):
        x = F.col("size") / F.col("mean")
        rate, words = F.exp(F.col("b") * x), F.col("n") * F.col("size")
        sums = (lengths.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                .groupBy("source").agg(F.sum(words * F.least(F.lit(float(cap)), rate)).alias("got"),
                                       F.sum(F.when(rate < cap, words * x * rate).otherwise(0.0)).alias("slope"))
                .withColumnRenamed("source", "of"))
        few = F.col("got") < F.col("target")
        # Newton's step on the logarithm of the words taken; where it leaves the interval, the middle.
        step = F.col("b") + F.ln(F.col("target") / F.col("got")) * F.col("got") / F.nullif(F.col("slope"), F.lit(0.0))
        state = saved(state.join(sums, F.col("source").eqNullSafe(F.col("of")))
                      .withColumns({"low": F.when(few, F.col("b")).otherwise(F.col("low")),
                                    "high": F.when(few, F.col("high")).otherwise(F.col("b")), "step": step})
                      .withColumn("b", F.when(F.col("step").between(F.col("low"), F.col("high")), F.col("step"))
                                  .otherwise((F.col("low") + F.col("high")) / 2))
                      .select(*state.columns), "tilt")
    return state.drop("low", "high")


def mix(sizes: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """Whole copies per document so that each source comes to its target.

    ``sizes`` has doc_id, source, size; ``targets`` has source, source_size,
    target. Returns doc_id, size, source_size, target, ``copies`` (0 to
    ``cap``) and ``taken`` (copies * size). A source misses its target by less
    than its smallest spare document where it can. Documents without words get
    no copies; a null source is a source of its own; reruns agree.
    """
    rates = tilts(sizes, targets, cap).withColumnRenamed("source", "of")
    rate = F.round(F.least(F.lit(float(cap)), F.exp(F.col("b") * F.col("size") / F.col("mean"))), 9)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    docs = saved(sizes.where("size > 0").join(rates, F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("rate", rate)
                 .select("doc_id", "source", "size", F.floor("rate").alias("whole"),
                         (draw - (F.col("rate") - F.floor("rate")) + 1).alias("turn")), "rates")
    # Documents get one more copy in order of turn until the target is reached, and another one turn later where
    # all have had theirs. Those longer than all that is missing (``room``) are passed over. Find the last turn bin by bin.
    cut = saved(docs.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("whole") * F.col("size")).alias("base"))
                .join(targets, F.col("of").eqNullSafe(F.col("source")))
                .select("of", (F.col("target") - F.col("base")).alias("missing"), F.lit(0.0).alias("turn_from"))
                .withColumn("room", F.col("missing")), "cut")
    width = cap + 1.0
    for _ in range(2):
        width /= _BINS
        bin_of = F.floor((F.col("turn") - F.col("turn_from")) / width)
        bins = (docs.where(F.col("whole") < cap)
                .select("source", "size", F.explode(F.sequence(F.lit(0), (cap - 1 - F.col("whole")).cast("int"))).alias("later"), "turn")
                .withColumn("turn", F.col("turn") + F.col("later")).join(cut, F.col("source").eqNullSafe(F.col("of")))
                .where("size <= room").withColumn("bin", bin_of).where((F.col("bin") >= 0) & (F.col("bin") < _BINS))
                .groupBy("of", "missing", "turn_from", "bin").agg(F.sum("size").alias("words")))
        upto = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        full = bins.withColumn("sum", F.sum("words").over(upto)).where(F.col("sum") <= F.col("missing"))
        # bins without documents cost nothing, so the cut moves on to the first bin that does not fit
        first_over = (bins.withColumn("sum", F.sum("words").over(upto)).where(F.col("sum") > F.col("missing"))
                      .groupBy("of").agg(F.min("bin").alias("next")))
        done = full.groupBy("of").agg(F.max("sum").alias("used"))
        cut = saved(cut.alias("c").join(done.withColumnRenamed("of", "d"), F.col("of").eqNullSafe(F.col("d")), "left")
                    .join(first_over.withColumnRenamed("of", "f"), F.col("of").eqNullSafe(F.col("f")), "left")
                    .select("of", (F.col("missing") - F.coalesce("used", F.lit(0))).alias("missing"),
                            (F.col("turn_from") + width * F.coalesce("next", F.lit(_BINS))).alias("turn_from"), "room"), "cut")
    more = F.when(F.col("size") <= F.col("room"), F.greatest(F.lit(0), F.ceil(F.col("turn_from") - F.col("turn")))).otherwise(0)
    copies = F.least(F.lit(cap), F.col("whole") + more)
    taken = saved(docs.join(cut, F.col("source").eqNullSafe(F.col("of")))
                  .select("doc_id", "source", "size", copies.alias("copies")), "copies")
    # What is still missing is filled with the largest documents that fit.
    picked = None
    for _ in range(4):
        spare = taken.where(F.col("copies") < cap)
        if picked is not None:
            spare = spare.join(picked.select("doc_id", "size"), ["doc_id", "size"], "left_anti")
        best = (spare.join(cut, F.col("source").eqNullSafe(F.col("of"))).where(F.col("size") <= F.col("missing"))
                .groupBy("of").agg(F.max(F.struct("size", "doc_id")).alias("best")).select("of", "best.*"))
        best = saved(best.where("doc_id IS NOT NULL"), "fill")
        cut = saved(cut.join(best.select(F.col("of").alias("b"), "size"), F.col("of").eqNullSafe(F.col("b")), "left")
                    .select("of", (F.col("missing") - F.coalesce("size", F.lit(0))).alias("missing"), "turn_from"), "cut")
        picked = best if picked is None else picked.union(best)
    extra = picked.select(F.col("doc_id").alias("more"), F.col("size").alias("more_size"))
    counted = (taken.join(extra, (F.col("doc_id") == F.col("more")) & (F.col("size") == F.col("more_size")), "left")
               .select("doc_id", "source", "size", (F.col("copies") + F.col("more").isNotNull().cast("int")).alias("copies")))
    everyone = counted.union(sizes.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long")))
    return (everyone.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document that bring the sources to weights 5, 2, 1, repeating."""
    sizes = saved(word_sizes(table(spark, folder, "documents")), "sizes")
    return mix(sizes, saved(source_targets(sizes), "targets"))
