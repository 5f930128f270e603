"""Streaming jobs: targets kept current from extracts read with Structured Streaming.

Each job starts an available-now streaming query over the delivered files,
waits for it to finish, and returns the target it maintains. The query's
checkpoint and the target live in a fresh folder under the shared root.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans.compaction import compact
from vaultline.plans.loading import stored_totals
from vaultline.plans.model import BY_NAME, CRM, ERP, LINE, ORDER
from vaultline.sources.extracts import BatchInfo, ExtractDir, batch_catalog
from vaultline.sources.scratch import new_workspace
from vaultline.sources.store import VaultStore
from vaultline.streaming.loaders import (
    extract_stream,
    keep_keys_current,
    load_streamed_snapshots,
    run_to_end,
)
from vaultline.streaming.vault import load_from_streams

CRM_EFFECTIVITY = replace(BY_NAME["customer_esat_history"], name="crm_customer_esat", sources=(CRM,))


def _setup(spark: SparkSession, source_dir: str, name: str) -> tuple[ExtractDir, VaultStore, str]:
    root = new_workspace(spark, name)
    return ExtractDir(spark, source_dir), VaultStore(spark, f"{root}/vault"), f"{root}/checkpoint"


def _logged(extracts: ExtractDir, source: str) -> dict[int, BatchInfo]:
    """What the extract log says of each snapshot of a source."""
    return {batch_no: info for (batch_no, name), info in batch_catalog(extracts).items() if name == source}


def customer_hub_from_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hub kept current from the CRM and ERP extracts read as streams."""
    ex, store, checkpoint = _setup(spark, source_dir, "stream-customer-hub")
    target = BY_NAME["customer_hub"]
    streams = [extract_stream(ex, CRM), extract_stream(ex, ERP)]
    run_to_end(keep_keys_current(store, target, streams, checkpoint))
    return store.read(target.name)


def order_line_link_from_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line link kept current from order lines read as a stream."""
    ex, store, checkpoint = _setup(spark, source_dir, "stream-order-line-link")
    target = BY_NAME["order_line_link"]
    run_to_end(keep_keys_current(store, target, [extract_stream(ex, LINE)], checkpoint))
    return store.read(target.name)


def order_status_sat_from_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status versions appended from order snapshots read as a stream."""
    ex, store, checkpoint = _setup(spark, source_dir, "stream-order-status")
    target = BY_NAME["order_status_sat_history"]
    logged = _logged(ex, ORDER)
    load_streamed_snapshots(store, target, extract_stream(ex, ORDER), lambda b: logged[b].loaded_at, checkpoint, logged)
    return store.read(target.name)


def crm_effectivity_from_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer effectivity maintained from snapshots arriving as a stream."""
    ex, store, checkpoint = _setup(spark, source_dir, "stream-crm-esat")
    logged = _logged(ex, CRM)
    load_streamed_snapshots(store, CRM_EFFECTIVITY, extract_stream(ex, CRM), lambda b: logged[b].loaded_at, checkpoint, logged)
    return store.read(CRM_EFFECTIVITY.name)


def vault_from_streams(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The whole raw vault from all six extracts read as streams; one row per target with its stored rows.

    With the ``root`` of a lasting vault, each run lands and loads what is new.
    """
    vault, _ = load_from_streams(ExtractDir(spark, source_dir), root or new_workspace(spark, "stream-vault"))
    return stored_totals(vault)


def compacted_vault(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The streamed vault with its many small files merged; one row per target with files before and after.

    With the ``root`` of a lasting vault, what is new is landed and loaded first.
    """
    vault, _ = load_from_streams(ExtractDir(spark, source_dir), root or new_workspace(spark, "compacted-vault"))
    found = [(c.target, c.rows, c.files_before, c.files_after) for c in compact(vault)]
    return spark.createDataFrame(found, "target string, rows long, files_before long, files_after long")
