"""Raw vault jobs: each stored target after its batches are loaded in order.

Every job here loads the delivered batches one at a time into the target it
reports, exactly as the nightly run does (stage, compare with stored rows,
append), and returns the stored rows. Variants of a target (high-water mark
off, a payload column added later, deletions dated by the wall clock) are
the same loader with one setting changed. Reports over a history (late rows
dropped, versions per load, deletions, returns) read the stored target with
its load number, so they need no second replay.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.config import DEFAULT
from vaultline.jobs.common import extracts, loaded_vault, stored
from vaultline.operators.sat import sat_from_archive
from vaultline.plans.model import BY_NAME, ORDER, metadata, stage_for
from vaultline.sources.scratch import new_workspace
from vaultline.sources.store import LOAD_COLUMN, VaultStore


def history(spark: SparkSession, source_dir: str, name: str, upto: int | None = None) -> DataFrame:
    """Stored rows of the named target after loading batches in order (up to ``upto``)."""
    vault = loaded_vault(spark, source_dir, [name], name=name, upto=upto)
    return stored(vault, name)


def customer_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer hub fed by CRM and ERP: each customer key once, at its first sighting."""
    return history(spark, source_dir, "customer_hub")


def order_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order hub fed by order headers and order lines."""
    return history(spark, source_dir, "order_hub")


def product_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product hub fed by the product master and by order lines."""
    return history(spark, source_dir, "product_hub")


def account_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP account hub."""
    return history(spark, source_dir, "account_hub")


def order_customer_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link of orders to their customers; a moved order gets a second link row."""
    return history(spark, source_dir, "order_customer_link")


def order_line_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link of each order line to its order and product."""
    return history(spark, source_dir, "order_line_link")


def account_customer_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link of each ERP account to its owning customer."""
    return history(spark, source_dir, "account_customer_link")


def customer_sat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attribute history over all CRM snapshots, high-water mark on."""
    return history(spark, source_dir, "customer_sat_history")


def customer_sat_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer satellite after its first load only."""
    return history(spark, source_dir, "customer_sat_history", upto=1)


def customer_address_sat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal address history: letter case counts, changed notes alone make no version."""
    return history(spark, source_dir, "customer_address_sat_history")


def order_status_sat_from_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order satellite filled in one load from all order snapshots at once.

    For a vault that starts with years of archived extracts: every status an
    order went through becomes a version at its own time, late rows included.
    """
    target = BY_NAME["order_status_sat_history"]
    staged = stage_for(target, extracts(spark, source_dir).extract(ORDER))
    rows = sat_from_archive(staged, target.hk, target.payload, target.hashdiff, extract_order="batch_no")
    store = VaultStore(spark, new_workspace(spark, "order-archive"))
    store.append(target.name, 1, rows, max_columns=[DEFAULT.ldts])
    return store.read(target.name)


def order_status_sat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status and amount history from the shop's order snapshots."""
    return history(spark, source_dir, "order_status_sat_history")


def order_line_sat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, price and discount history of each order line."""
    return history(spark, source_dir, "order_line_sat_history")


def product_sat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master attribute history."""
    return history(spark, source_dir, "product_sat_history")


def account_sat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP account terms and balance history."""
    return history(spark, source_dir, "account_sat_history")


def phone_msat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers per customer and type, with deleted and returning members."""
    return history(spark, source_dir, "phone_msat_history")


def phone_msat_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-active phone satellite after its first load only."""
    return history(spark, source_dir, "phone_msat_history", upto=1)


def customer_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each customer key was present in either source, or deleted from both."""
    return history(spark, source_dir, "customer_esat_history")


def customer_esat_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer effectivity satellite after its first load only."""
    return history(spark, source_dir, "customer_esat_history", upto=1)


def order_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each order was held by the shop and when it was purged."""
    return history(spark, source_dir, "order_esat_history")


def order_customer_link_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effectivity of order-customer links: a moved or purged order closes its link."""
    return history(spark, source_dir, "order_customer_link_esat_history")


def order_line_link_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effectivity of order-line links."""
    return history(spark, source_dir, "order_line_link_esat_history")


def product_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effectivity of products in the product master."""
    return history(spark, source_dir, "product_esat_history")


def account_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effectivity of ERP accounts."""
    return history(spark, source_dir, "account_esat_history")


def account_customer_link_esat_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effectivity of account ownership links."""
    return history(spark, source_dir, "account_customer_link_esat_history")


CUSTOMER_SAT = BY_NAME["customer_sat_history"]
CUSTOMER_SAT_NO_MARK = replace(CUSTOMER_SAT, name="customer_sat_history_no_mark", high_water_mark=False)
CUSTOMER_SAT_NEW_COLUMN = replace(
    CUSTOMER_SAT, name="customer_sat_new_column", added_payload=((5, "loyalty_tier"),)
)
CUSTOMER_ESAT_WALL_CLOCK = replace(
    BY_NAME["customer_esat_history"], name="customer_esat_wall_clock", wall_clock=True
)


def customer_sat_history_no_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attribute history with the high-water mark switched off."""
    vault = loaded_vault(spark, source_dir, [CUSTOMER_SAT_NO_MARK], name="sat-no-mark")
    return stored(vault, CUSTOMER_SAT_NO_MARK.name)


def customer_sat_new_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer satellite whose payload gains ``loyalty_tier`` from batch 5 on.

    The stored table gains the column with the first load that carries it;
    rows of earlier loads read NULL.
    """
    vault = loaded_vault(spark, source_dir, [CUSTOMER_SAT_NEW_COLUMN], name="sat-new-column")
    return stored(vault, CUSTOMER_SAT_NEW_COLUMN.name)


def customer_esat_wall_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer effectivity where deletions are dated by each load run's own clock."""
    vault = loaded_vault(spark, source_dir, [CUSTOMER_ESAT_WALL_CLOCK], name="esat-wall-clock")
    return stored(vault, CUSTOMER_ESAT_WALL_CLOCK.name)


def customer_sat_late_rows_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rows the satellite's high-water mark discards, per load.

    The mark of load ``b`` is the newest stored ``last_updated`` after loads
    before ``b``: a running maximum over the stored loads (one row per load).
    """
    vault = loaded_vault(spark, source_dir, ["customer_sat_history"], name="late-rows")
    per_load = (
        stored(vault, "customer_sat_history", with_load=True)
        .groupBy(LOAD_COLUMN)
        .agg(F.max("last_updated").alias("__newest"))
    )
    loads = (
        extracts(spark, source_dir).extract_log()
        .filter(F.col("source_name") == "crm.customer")
        .select(F.col("batch_no").alias(LOAD_COLUMN))
        .distinct()
    )
    # One row per load (a handful), so an unpartitioned running maximum is cheap.
    earlier = Window.orderBy(LOAD_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    marks = loads.join(per_load, on=LOAD_COLUMN, how="left").select(
        F.col(LOAD_COLUMN).cast("int").alias("batch_no"),
        F.max("__newest").over(earlier).alias("__mark"),
    )
    crm = extracts(spark, source_dir).extract("crm.customer").select("batch_no", "cust_no", "load_ts")
    return (
        crm.join(marks, on="batch_no", how="inner")
        .filter(F.col("load_ts") <= F.col("__mark"))
        .select("batch_no", "cust_no", "load_ts")
    )


def customer_sat_versions_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitoring: satellite rows and new keys appended by each load, per record source."""
    vault = loaded_vault(spark, source_dir, ["customer_sat_history"], name="sat-versions")
    rows = stored(vault, "customer_sat_history", with_load=True)
    first = rows.groupBy("hk_customer").agg(F.min(LOAD_COLUMN).alias("__first"))
    return (
        rows.join(first, on="hk_customer", how="inner")
        .groupBy(F.col(LOAD_COLUMN).cast("int").alias("batch_no"), "dv_source")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(F.col(LOAD_COLUMN) == F.col("__first"), 1).otherwise(0)).cast("bigint").alias("new_keys"),
        )
    )


ESAT_COLUMNS = ["hk_customer", "last_updated", "dv_source", "start_date", "end_date"]


def customer_esat_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers noticed as deleted: one row per key and load that found them missing."""
    esat = history(spark, source_dir, "customer_esat_history")
    return esat.filter(F.col("is_deleted")).select(*ESAT_COLUMNS)


def customer_esat_reappear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers back after a recorded deletion, with the time of their return."""
    vault = loaded_vault(spark, source_dir, ["customer_esat_history"], name="esat-returns")
    rows = stored(vault, "customer_esat_history", with_load=True)
    before = (
        Window.partitionBy("hk_customer")
        .orderBy(LOAD_COLUMN, "last_updated")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deleted_before = F.max(F.col("is_deleted").cast("int")).over(before)
    return (
        rows.withColumn("__deleted_before", deleted_before)
        .filter(~F.col("is_deleted") & (F.col("__deleted_before") == 1))
        .select(*ESAT_COLUMNS)
    )


def phone_msat_tombstones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone members found missing from a snapshot, with the batch whose load noticed it."""
    vault = loaded_vault(spark, source_dir, ["phone_msat_history"], name="phone-tombstones")
    rows = stored(vault, "phone_msat_history", with_load=True)
    return rows.filter(F.col("is_deleted")).select(
        F.col(LOAD_COLUMN).cast("int").alias("batch_no"),
        "hk_customer", "phone_type", "hd_phone", "last_updated", "dv_source", "phone",
    )


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"replace", "metadata"}]
