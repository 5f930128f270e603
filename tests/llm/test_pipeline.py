"""The pipeline's stages on awkward tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("dor", "fen", "gis", "hul", "jat", "kem")]
CLASHING = ["copies", "copy", "unnamed", "gone", "of", "lines_dropped", "row", "size", "component", "predicted"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


@pytest.mark.parametrize("count", [0, 40])
def test_stages_keep_columns_whatever_their_names(spark, tmp_path, count):
    more = "".join(f", {c} string" for c in CLASHING)
    rows = [(i or None, prose(i, 60), "ab"[i % 2], *(f"{c}{i}" for c in CLASHING)) for i in range(count)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string{more}")
    spark.createDataFrame([(i, i % 2) for i in range(1, count)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    known = {r[1]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, docs, str(tmp_path)).cache()
        assert left.columns == docs.columns, name
        found = [tuple(r) for r in left.collect()]
        assert all(r == known[r[1]] for r in found) and bool(found) == bool(count), name
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).select("doc_id").distinct().count() == count
