"""Source extracts and the extract log.

Each source system delivers one full snapshot per batch. A source is read
with its **declared** schema, and a delivered file whose schema differs is
rejected before anything is staged, so a renamed or retyped column cannot
silently turn into NULLs. The extract log says, per batch and source, the
load timestamp the on-time rows carry, the clock of the run that loads the
batch, and whether the snapshot is complete.

Extracts are located by source name in a directory: ``crm.customer`` is the
Parquet table ``<dir>/crm_customer.parquet`` holding every batch, read with
a ``batch_no`` filter that Spark pushes down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS = "struct<street:string,postcode:string,city:string,country:string>"
SHIPPING = "struct<method:string,country:string,postcode:string>"

# Declared schema of every source extract, in delivery column order.
DECLARED_SCHEMAS: dict[str, str] = {
    "crm.customer": (
        "cust_no string, batch_no int, load_ts timestamp_ntz, src_system string, "
        "full_name string, email string, segment string, credit_limit decimal(12,2), "
        f"birth_date date, address {ADDRESS}, tags array<string>, notes string, "
        "loyalty_tier string"
    ),
    "crm.phone": (
        "cust_no string, phone_type string, phone string, batch_no int, "
        "load_ts timestamp_ntz, src_system string"
    ),
    "erp.account": (
        "account_no string, cust_no string, batch_no int, load_ts timestamp_ntz, "
        "src_system string, currency string, payment_terms string, blocked boolean, "
        "balance decimal(14,2), updated_at timestamp_ntz"
    ),
    "pim.product": (
        "product_code string, batch_no int, load_ts timestamp_ntz, src_system string, "
        "product_name string, brand string, category string, unit_price decimal(10,2), "
        "weight_kg double, active boolean"
    ),
    "shop.order": (
        "order_id bigint, cust_no string, batch_no int, load_ts timestamp_ntz, "
        "src_system string, order_ts timestamp_ntz, status string, currency string, "
        f"total_amount decimal(14,2), shipping {SHIPPING}"
    ),
    "shop.order_line": (
        "order_id bigint, line_no int, product_code string, quantity int, "
        "unit_price decimal(10,2), discount_pct double, batch_no int, "
        "load_ts timestamp_ntz, src_system string"
    ),
}

EXTRACT_LOG_SCHEMA = (
    "batch_no int, source_name string, load_ts timestamp_ntz, loaded_at timestamp_ntz, "
    "status string, deliveries int, file_path string"
)

# Business key columns of each source, as the intake checks see them.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "crm.customer": ("cust_no",),
    "crm.phone": ("cust_no", "phone_type"),
    "erp.account": ("account_no",),
    "pim.product": ("product_code",),
    "shop.order": ("order_id",),
    "shop.order_line": ("order_id", "line_no"),
}


class SchemaMismatch(ValueError):
    """A delivered extract does not have its declared schema."""


class UnknownBatch(ValueError):
    """An extract holds rows of a batch the extract log does not list."""


def declared_schema(source_name: str) -> T.StructType:
    return T.StructType.fromDDL(DECLARED_SCHEMAS[source_name])


def table_name(source_name: str) -> str:
    """File stem of a source: ``crm.customer`` is stored as ``crm_customer``."""
    return source_name.replace(".", "_")


def _same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    def shape(s: T.StructType) -> list[tuple[str, str]]:
        return [(f.name.lower(), f.dataType.simpleString()) for f in s.fields]

    return shape(actual) == shape(declared)


@dataclass(frozen=True)
class ExtractDir:
    """The extracts of all sources and their extract log, in one directory."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def read_table(self, name: str) -> DataFrame:
        """Any table of the directory as delivered (schema from the files)."""
        return self.spark.read.parquet(self.table_path(name))

    def check_schema(self, source_name: str) -> None:
        """Raise ``SchemaMismatch`` unless the files carry the declared schema."""
        actual = self.spark.read.parquet(self.table_path(table_name(source_name))).schema
        declared = declared_schema(source_name)
        if not _same_shape(actual, declared):
            raise SchemaMismatch(
                f"{source_name}: delivered {actual.simpleString()}, "
                f"declared {declared.simpleString()}"
            )

    def extract(self, source_name: str, check: bool = True) -> DataFrame:
        """All batches of a source, read with its declared schema."""
        if check:
            self.check_schema(source_name)
        path = self.table_path(table_name(source_name))
        return self.spark.read.schema(declared_schema(source_name)).parquet(path)

    def bytes(self, source_name: str) -> int:
        """Size of the files of a source, all batches together."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.table_path(table_name(source_name)))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return int(files.getContentSummary(path).getLength())

    def batch(self, source_name: str, batch_no: int, check: bool = False) -> DataFrame:
        """One delivered snapshot of a source; the filter is pushed down to the scan."""
        return self.extract(source_name, check).filter(F.col("batch_no") == F.lit(batch_no))

    def extract_log(self) -> DataFrame:
        path = self.table_path("extract_log")
        return self.spark.read.schema(EXTRACT_LOG_SCHEMA).parquet(path)


@dataclass(frozen=True)
class BatchInfo:
    """What the extract log says about one batch of one source."""

    batch_no: int
    source_name: str
    load_ts: str
    loaded_at: str
    status: str
    deliveries: int

    @property
    def complete(self) -> bool:
        return self.status == "complete"


def batch_catalog(extracts: ExtractDir) -> dict[tuple[int, str], BatchInfo]:
    """The extract log as a small driver-side dictionary.

    The log has one row per batch and source (a few rows per night), so it is
    bounded by the number of deliveries, not by the data.
    """
    rows = (
        extracts.extract_log()
        .select(
            "batch_no",
            "source_name",
            F.date_format("load_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("load_ts"),
            F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("loaded_at"),
            "status",
            "deliveries",
        )
        .dropDuplicates(["batch_no", "source_name"])
        .collect()
    )
    return {
        (r.batch_no, r.source_name): BatchInfo(
            r.batch_no, r.source_name, r.load_ts, r.loaded_at, r.status, r.deliveries
        )
        for r in rows
    }


def delivered_batches(extracts: ExtractDir, source_name: str) -> set[int]:
    """Batch numbers that a source holds rows of; ``UnknownBatch`` if one is missing from the extract log."""
    logged = extracts.extract_log().filter(F.col("source_name") == source_name).select("batch_no", F.lit(True).alias("logged"))
    rows = extracts.extract(source_name, check=False).select("batch_no").distinct().join(logged.distinct(), "batch_no", "left").collect()
    stray = sorted(r.batch_no for r in rows if not r.logged)
    if stray:
        raise UnknownBatch(f"{source_name}: batch {stray[0]} is not in the extract log")
    return {r.batch_no for r in rows}
