"""Staging and intake jobs: what a load sees before anything is stored.

* staging jobs show the stages the loaders consume (all rows, metadata,
  hash keys and one ghost row);
* the intake validation checks every delivered batch against the extract
  log before loading;
* the key audit and the uniqueness check report dirty business keys and
  keys a satellite load cannot order, without changing any staged row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.common import extracts
from vaultline.operators.sat import unique_violations, with_hashdiff
from vaultline.operators.staging import stage
from vaultline.plans.model import metadata
from vaultline.sources.extracts import BUSINESS_KEYS, DECLARED_SCHEMAS, delivered_batches
from vaultline.sources.scratch import new_workspace

ORDER_LINE_KEYS = {
    "hk_order": ["order_id"],
    "hk_product": ["product_code"],
    "hk_order_line": ["order_id", "line_no", "product_code"],
}


def stage_crm_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All CRM customer rows staged with record source, load time and hash key, plus the ghost."""
    crm = extracts(spark, source_dir).extract("crm.customer")
    return stage(crm, derived=metadata(), hashed={"hk_customer": ["cust_no"]})


def stage_last_crm_snapshot_derived(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch 8 of the CRM staged with a constant source, a cleaned segment and a key on it."""
    last = extracts(spark, source_dir).extract("crm.customer").filter(F.col("batch_no") == 8)
    derived = {
        "dv_source": "!crm",
        "last_updated": "load_ts",
        "segment": F.upper(F.trim(F.col("segment"))),
    }
    hashed = {"hk_customer": ["cust_no"], "hk_segment": ["segment"]}
    return stage(last, derived=derived, hashed=hashed)


def stage_orders_keys_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop orders staged with metadata and hash keys only; every source column dropped."""
    orders = extracts(spark, source_dir).extract("shop.order")
    hashed = {
        "hk_order": ["order_id"],
        "hk_customer": ["cust_no"],
        "hk_order_customer": ["order_id", "cust_no"],
    }
    return stage(orders, derived=metadata(), hashed=hashed, include_source_columns=False)


def stage_shop_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop order lines staged with order, product and order-line hash keys and the ghost."""
    lines = extracts(spark, source_dir).extract("shop.order_line")
    return stage(lines, derived=metadata(), hashed=ORDER_LINE_KEYS)


def stage_lineitem_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared lineitem table staged with order, part, supplier and lineitem link keys."""
    lineitem = extracts(spark, source_dir).read_table("lineitem")
    derived = {"dv_source": "!tpch", "last_updated": F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")}
    hashed = {
        "hk_order": ["l_orderkey"],
        "hk_part": ["l_partkey"],
        "hk_supplier": ["l_suppkey"],
        "hk_lineitem": ["l_orderkey", "l_partkey", "l_suppkey"],
    }
    return stage(lineitem, derived=derived, hashed=hashed)


# Sources carrying a customer business key, by table name.
CUSTOMER_KEY_SOURCES = {
    "crm_customer": "crm.customer",
    "crm_phone": "crm.phone",
    "erp_account": "erp.account",
    "shop_order": "shop.order",
}


def dirty_key_reason(key: F.Column) -> F.Column:
    """Why a business key is dirty (first matching reason), or NULL for a clean key."""
    stripped = F.trim(key)
    return (
        F.when(key.isNull(), F.lit("null"))
        .when(stripped == F.lit(""), F.lit("blank"))
        .when(key != stripped, F.lit("padded"))
        .when(key.rlike(r"\p{Ll}"), F.lit("lower_case"))
    )


def customer_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine report of dirty customer keys: rows, first and last batch per table and key.

    The report is written to a quarantine table under the shared root and read
    back from there; staged rows are not changed.
    """
    ex = extracts(spark, source_dir)
    union = None
    for table, source in CUSTOMER_KEY_SOURCES.items():
        part = ex.extract(source).select(F.lit(table).alias("table_name"), "cust_no", "batch_no")
        union = part if union is None else union.unionByName(part)
    flagged = union.withColumn("reason", dirty_key_reason(F.col("cust_no"))).filter(F.col("reason").isNotNull())
    report = flagged.groupBy("table_name", "cust_no", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )
    path = new_workspace(spark, "key-quarantine")
    report.write.parquet(path)
    return spark.read.parquet(path)


def customer_versions_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys a satellite load cannot order, per batch: several versions or the zero key."""
    crm = extracts(spark, source_dir).extract("crm.customer")
    staged = stage(crm, derived=metadata(), hashed={"hk_customer": ["cust_no"]}, ghost=False)
    payload = ["full_name", "email", "segment", "credit_limit", "birth_date"]
    rows = staged.select(
        "batch_no", "hk_customer", "last_updated", "dv_source", *payload
    )
    hd_rows = with_hashdiff(rows, ["batch_no", "hk_customer"], payload, "hd_customer")
    report = unique_violations(hd_rows, "hk_customer", "hd_customer", by=["batch_no"])
    return report.select("batch_no", "hk_customer", "staged_rows", "versions")


def intake_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered batch checked against the extract log before loading.

    Raises if a source's schema differs from its declaration or if a source
    holds a batch the log does not list. One row per log entry: rows, distinct
    rows, rows with a blank business key, late rows and whether the snapshot
    is usable (complete).
    """
    ex = extracts(spark, source_dir)
    log = ex.extract_log().dropDuplicates(["batch_no", "source_name"])
    per_source = None
    for source in DECLARED_SCHEMAS:
        ex.check_schema(source)
        delivered_batches(ex, source)
        rows = ex.extract(source, check=False)
        keys = BUSINESS_KEYS[source]
        blank = None
        for k in keys:
            text = F.col(k).cast("string")
            term = text.isNull() | (F.trim(text) == F.lit(""))
            blank = term if blank is None else blank | term
        logged = log.filter(F.col("source_name") == source).select(
            "batch_no", F.col("load_ts").alias("__log_ts")
        )
        whole_row = F.struct(*[F.col(c) for c in rows.columns])
        agg = (
            rows.join(logged, on="batch_no", how="left")
            .groupBy("batch_no")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(whole_row).alias("distinct_rows"),
                F.sum(F.when(blank, 1).otherwise(0)).cast("bigint").alias("blank_keys"),
                F.sum(F.when(F.col("load_ts") < F.col("__log_ts"), 1).otherwise(0)).cast("bigint").alias("late_rows"),
            )
            .withColumn("source_name", F.lit(source))
        )
        per_source = agg if per_source is None else per_source.unionByName(agg)
    zero = F.lit(0).cast("bigint")
    return log.join(per_source, on=["source_name", "batch_no"], how="left").select(
        "source_name",
        "batch_no",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_rows", zero).alias("distinct_rows"),
        F.coalesce("blank_keys", zero).alias("blank_keys"),
        F.coalesce("late_rows", zero).alias("late_rows"),
        (F.col("status") == F.lit("complete")).alias("usable_snapshot"),
    )

