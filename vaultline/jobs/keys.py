"""Key and fingerprint jobs over the delivered extracts.

These apply the column functions of ``vaultline.functions`` to whole
tables: one projection (or one distinct) per job, no Python in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_columns, hashdiff, integer_key, natural_key, surrogate_key
from vaultline.jobs.common import extracts

CUSTOMER_PAYLOAD = ["full_name", "email", "segment", "credit_limit", "birth_date"]
ORDER_LINE_FIELDS = ["order_id", "line_no", "product_code"]


def _crm(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts(spark, source_dir).extract("crm.customer")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts(spark, source_dir).extract("shop.order_line")


def customer_hash_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash key of every distinct customer business key delivered by the CRM."""
    keys = _crm(spark, source_dir).select("cust_no").distinct()
    return keys.select("cust_no", surrogate_key(["cust_no"], keys.schema).alias("hk_customer"))


def customer_integer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """64-bit integer surrogate key (``decimal(20,0)``) of every distinct customer key."""
    keys = _crm(spark, source_dir).select("cust_no").distinct()
    return keys.select("cust_no", integer_key(["cust_no"], keys.schema).alias("sk_customer"))


def order_line_hash_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite hash key of each distinct (order, line, product) combination."""
    combos = _lines(spark, source_dir).select(*ORDER_LINE_FIELDS).distinct()
    return combos.select(*ORDER_LINE_FIELDS, surrogate_key(ORDER_LINE_FIELDS, combos.schema).alias("hk_order_line"))


def order_line_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable dash-joined natural key of each distinct order-line combination."""
    combos = _lines(spark, source_dir).select(*ORDER_LINE_FIELDS).distinct()
    return combos.select(*ORDER_LINE_FIELDS, natural_key(ORDER_LINE_FIELDS, combos.schema).alias("nk_order_line"))


def order_line_keys_in_one_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order-line row with its order, product and order-line hash keys added."""
    lines = _lines(spark, source_dir)
    spec = {"hk_order": ["order_id"], "hk_product": ["product_code"], "hk_order_line": ORDER_LINE_FIELDS}
    return hash_columns(lines, spec)


def _customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _crm(spark, source_dir).select(
        "cust_no", "batch_no", "load_ts", *CUSTOMER_PAYLOAD
    )


def customer_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change fingerprint of the customer payload for every CRM row, ignoring case and spaces."""
    rows = _customer_rows(spark, source_dir)
    return rows.withColumn("hd_customer", hashdiff(CUSTOMER_PAYLOAD, rows.schema))


def customer_fingerprints_case_sensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer fingerprint in which letter case is significant."""
    rows = _customer_rows(spark, source_dir)
    return rows.withColumn("hd_customer", hashdiff(CUSTOMER_PAYLOAD, rows.schema, case_sensitive=True))


def customer_fingerprints_without_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer fingerprint that carries the notes column but leaves it out of the hash."""
    rows = _crm(spark, source_dir).select("cust_no", "batch_no", "load_ts", *CUSTOMER_PAYLOAD, "notes")
    hd = hashdiff([*CUSTOMER_PAYLOAD, "notes"], rows.schema, exclude=["NOTES"])
    return rows.withColumn("hd_customer", hd)


def contact_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact fingerprint with separator ';', NULL token '<null>' and a constant schema tag."""
    rows = _crm(spark, source_dir).select("cust_no", "batch_no", "email", "segment")
    items = ["email", "segment", ("schema_tag", F.lit("v2"))]
    hd = hashdiff(items, rows.schema, concat_string=";", null_placeholder_string="<null>")
    return rows.withColumn("hd_contact", hd)


def segment_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-column fingerprint of the segment: NULL when the segment is blank."""
    rows = _crm(spark, source_dir).select("cust_no", "batch_no", "segment")
    return rows.withColumn("hd_segment", hashdiff("segment", rows.schema))


def nested_payload_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of the postal address struct and the tag list, as compact JSON."""
    rows = _crm(spark, source_dir).select("cust_no", "batch_no", "address", "tags")
    return rows.withColumn("hd_nested", hashdiff(["address", "tags"], rows.schema))
