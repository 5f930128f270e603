"""Intake checks reject extracts that do not match their declaration or the log."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from vaultline.jobs import staging
from vaultline.sources.extracts import (
    DECLARED_SCHEMAS,
    ExtractDir,
    SchemaMismatch,
    UnknownBatch,
    delivered_batches,
    table_name,
)


def copy_extracts(spark, source_dir):
    """Copy every source table and the log into a fresh folder the test may alter."""
    out = tempfile.mkdtemp(prefix="vaultline-intake-")
    src = ExtractDir(spark, source_dir)
    for name in [table_name(s) for s in DECLARED_SCHEMAS] + ["extract_log"]:
        src.read_table(name).write.parquet(f"{out}/{name}.parquet")
    return out


def test_renamed_column_is_rejected(spark, small):
    path = f"{small}/crm_phone.parquet"
    renamed = spark.read.parquet(path).withColumnRenamed("phone", "phone_number")
    target = tempfile.mkdtemp(prefix="vaultline-intake-")
    renamed.write.parquet(f"{target}/crm_phone.parquet")
    ex = ExtractDir(spark, target)
    with pytest.raises(SchemaMismatch):
        ex.check_schema("crm.phone")


def test_batch_missing_from_log_is_rejected(spark, small):
    folder = copy_extracts(spark, small)
    extra = spark.read.parquet(f"{folder}/pim_product.parquet").limit(1).withColumn("batch_no", F.lit(99))
    extra.write.mode("append").parquet(f"{folder}/pim_product.parquet")
    with pytest.raises(UnknownBatch):
        delivered_batches(ExtractDir(spark, folder), "pim.product")
    with pytest.raises(UnknownBatch):
        staging.intake_validation(spark, folder)


def test_partial_snapshot_is_not_usable(spark, small):
    rows = {(r.source_name, r.batch_no): r for r in staging.intake_validation(spark, small).collect()}
    assert not rows[("crm.phone", 6)].usable_snapshot
    assert all(r.usable_snapshot for k, r in rows.items() if k != ("crm.phone", 6))
    assert rows[("shop.order_line", 3)].rows > rows[("shop.order_line", 3)].distinct_rows


def test_declared_timestamps_have_no_zone(spark, small):
    log = ExtractDir(spark, small).extract_log()
    first = log.filter("batch_no = 1 and source_name = 'crm.customer'").first()
    assert first.load_ts == dt.datetime(2025, 6, 1, 2, 0)
