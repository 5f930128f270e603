"""Current-state business views over a loaded vault, and replays of them per batch.

``views`` builds each view from a vault's stored targets as a lazy
DataFrame; ``publish`` registers them by name as temporary views so SQL
users can query the current state without anything being stored. Job
functions load exactly the targets a view needs and return it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.config import VaultConfig
from vaultline.functions.keys import zero_key
from vaultline.jobs.common import loaded_vault, open_vault, stored
from vaultline.operators.business import HubRef, business_hub, business_link, business_sat
from vaultline.operators.ranking import latest_after_each_load
from vaultline.plans.loading import Vault, after_loads, recent_rows, run
from vaultline.plans.snapshots import write_copies
from vaultline.sources.store import LOAD_COLUMN, VaultStore

CUSTOMER_PAYLOAD = ["full_name", "email", "segment", "credit_limit", "birth_date"]


def latest_rows(vault: Vault, name: str) -> tuple[DataFrame, bool]:
    """Stored rows of a satellite that hold the latest one of every key.

    The flag says whether they hold no others. They are read by their buckets where
    the store has them, so views bring them together with their hub or link unshuffled.
    """
    rows, is_latest = recent_rows(vault, next(t for t in vault.targets if t.name == name), vault.store.read(name))
    return (stored(vault, name), False) if rows is None else (rows, is_latest)


def _keys(vault: Vault, name: str) -> DataFrame:
    """A stored hub or link, by its buckets where the store has them."""
    dealt = vault.store.read_dealt(name)
    return stored(vault, name) if dealt is None else dealt


def _attributes(vault: Vault, parent: DataFrame, name: str, hk: str, **members) -> DataFrame:
    rows, is_latest = latest_rows(vault, name)
    return business_sat(parent, rows, hk, config=vault.config, sat_is_latest=is_latest, **members)


def _live_hub(vault: Vault, hub: str, esat: str, hk: str, **keys) -> DataFrame:
    rows, is_latest = latest_rows(vault, esat)
    return business_hub(_keys(vault, hub), rows, hk, config=vault.config, esat_is_latest=is_latest, **keys)


def live_customers(vault: Vault) -> DataFrame:
    """Business hub: customer hub rows whose latest effectivity row is live (ghost included)."""
    return _live_hub(vault, "customer_hub", "customer_esat_history", "hk_customer")


def live_customers_with_keys(vault: Vault) -> DataFrame:
    """Live customers with the readable (``nk_customer``) and integer (``sk_customer``) keys."""
    return _live_hub(vault, "customer_hub", "customer_esat_history", "hk_customer",
                     natural_key_on=True, integer_key_on=True)


def live_orders(vault: Vault) -> DataFrame:
    return _live_hub(vault, "order_hub", "order_esat_history", "hk_order")


def live_products(vault: Vault) -> DataFrame:
    return _live_hub(vault, "product_hub", "product_esat_history", "hk_product")


def live_accounts(vault: Vault) -> DataFrame:
    return _live_hub(vault, "account_hub", "account_esat_history", "hk_account")


def _live_link(vault: Vault, link: str, esat: str, hk: str, hubs) -> DataFrame:
    rows, is_latest = latest_rows(vault, esat)
    return business_link(_keys(vault, link), rows, hk, hubs, config=vault.config, esat_is_latest=is_latest)


def customer_attributes(vault: Vault) -> DataFrame:
    """Business satellite: latest attributes of each live customer that has any."""
    return _attributes(vault, live_customers(vault), "customer_sat_history", "hk_customer")


def customer_phones(vault: Vault) -> DataFrame:
    """Multi-active business satellite: live phone members of live customers."""
    return _attributes(vault, live_customers(vault), "phone_msat_history", "hk_customer", member_keys=["phone_type"])


def order_customers(vault: Vault) -> DataFrame:
    """Business link: live order-customer links whose order and customer are live."""
    return _live_link(
        vault, "order_customer_link", "order_customer_link_esat_history", "hk_order_customer",
        [HubRef(live_orders(vault), "hk_order"), HubRef(live_customers(vault), "hk_customer")],
    )


def order_lines(vault: Vault) -> DataFrame:
    """Business link: live order lines whose order and product are live."""
    return _live_link(
        vault, "order_line_link", "order_line_link_esat_history", "hk_order_line",
        [HubRef(live_orders(vault), "hk_order"), HubRef(live_products(vault), "hk_product")],
    )


def order_line_attributes(vault: Vault) -> DataFrame:
    """Business satellite: latest quantity, price and discount of every live order line."""
    return _attributes(vault, order_lines(vault), "order_line_sat_history", "hk_order_line")


def order_status(vault: Vault) -> DataFrame:
    """Business satellite: latest status and amount of every live order."""
    return _attributes(vault, live_orders(vault), "order_status_sat_history", "hk_order")


def account_owners(vault: Vault) -> DataFrame:
    """Business link: open ERP accounts with their live owning customer."""
    return _live_link(
        vault, "account_customer_link", "account_customer_link_esat_history", "hk_account_customer",
        [HubRef(live_accounts(vault), "hk_account"), HubRef(live_customers(vault), "hk_customer")],
    )


def segment_counts(attributes: DataFrame) -> DataFrame:
    """Customers per segment, the segment normalized as for hashing (case, outer spaces)."""
    segment = F.nullif(F.upper(F.trim(F.col("segment"))), F.lit(""))
    return attributes.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("customers"))


# The published views: name, builder, and the targets it reads.
VIEWS: dict[str, tuple[Callable[[Vault], DataFrame], tuple[str, ...]]] = {
    "current_customers": (live_customers, ("customer_hub", "customer_esat_history")),
    "current_customers_with_keys": (live_customers_with_keys, ("customer_hub", "customer_esat_history")),
    "current_customer_attributes": (
        customer_attributes, ("customer_hub", "customer_esat_history", "customer_sat_history"),
    ),
    "current_customer_phones": (
        customer_phones, ("customer_hub", "customer_esat_history", "phone_msat_history"),
    ),
    "current_order_customers": (
        order_customers,
        ("order_customer_link", "order_customer_link_esat_history", "order_hub", "order_esat_history",
         "customer_hub", "customer_esat_history"),
    ),
    "current_order_lines": (
        order_lines,
        ("order_line_link", "order_line_link_esat_history", "order_hub", "order_esat_history",
         "product_hub", "product_esat_history"),
    ),
    "current_order_status": (
        order_status, ("order_hub", "order_esat_history", "order_status_sat_history"),
    ),
    "current_account_owners": (
        account_owners,
        ("account_customer_link", "account_customer_link_esat_history", "account_hub",
         "account_esat_history", "customer_hub", "customer_esat_history"),
    ),
}


def register_views(vault: Vault) -> list[str]:
    """Register, over the loads stored now, every view whose targets the vault holds."""
    held = {t.name for t in vault.targets}
    names = [name for name, (_, targets) in VIEWS.items() if set(targets) <= held]
    for name in names:
        VIEWS[name][0](vault).createOrReplaceTempView(name)
    return names


def publish(vault: Vault) -> list[str]:
    """Publish every current-state view by name over the vault's stored targets.

    Views are lazy: nothing is stored. A registered view lists the loads
    stored when it was built, so the views are registered again after every
    later run that commits loads to this vault.
    """
    names = register_views(vault)
    after_loads(vault, register_views)
    return names


def _view_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    build, targets = VIEWS[name]

    def job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
        vault = loaded_vault(spark, source_dir, list(targets), name=name, root=root)
        return build(vault)

    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


current_customers = _view_job("current_customers")
current_customers_with_keys = _view_job("current_customers_with_keys")
current_customer_attributes = _view_job("current_customer_attributes")
current_customer_phones = _view_job("current_customer_phones")
current_order_customers = _view_job("current_order_customers")
current_order_lines = _view_job("current_order_lines")
current_order_status = _view_job("current_order_status")
current_account_owners = _view_job("current_account_owners")


#: Settings of a vault that keeps late rows, adds readable keys and has column names of its own.
OWN_SETTINGS = VaultConfig(
    ldts="load_dts", source="record_source", key_null="^^", high_water_mark=False, natural_key=True, integer_key=True, check_unique=True,
)


def order_lines_under_own_settings(
    spark: SparkSession, source_dir: str, root: str | None = None, config: VaultConfig = OWN_SETTINGS
) -> DataFrame:
    """Current order lines with their attributes, from a vault whose settings are made once for all of it."""
    targets = [*VIEWS["current_order_lines"][1], "order_line_sat_history"]
    return order_line_attributes(loaded_vault(spark, source_dir, targets, name="own-settings", root=root, config=config))


def customers_per_segment_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many live customers are in each segment now, after all loads."""
    return segment_counts(current_customer_attributes(spark, source_dir))


def publish_current_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the vault, publish every current-state view by name, and count each view's rows."""
    targets = sorted({t for _, ts in VIEWS.values() for t in ts})
    vault = loaded_vault(spark, source_dir, targets, name="published")
    names = publish(vault)
    counts = None
    for name in names:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _batches(vault: Vault) -> list[int]:
    return sorted({b for b, _ in vault.catalog()})


def _live_after_each_load(vault: Vault) -> DataFrame:
    esat = stored(vault, "customer_esat_history", with_load=True).select(
        "hk_customer", "last_updated", "is_deleted", "dv_source", LOAD_COLUMN
    )
    order = [F.col("last_updated").desc_nulls_last(), F.col("is_deleted").desc(), F.col("dv_source")]
    states = latest_after_each_load(esat, ["hk_customer"], order, LOAD_COLUMN, _batches(vault))
    return states.filter(~F.col("is_deleted") & (F.col("hk_customer") != zero_key())).select(
        "batch_no", "hk_customer"
    )


def live_customers_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of live customers (ghost not counted) after each load."""
    vault = loaded_vault(spark, source_dir, ["customer_esat_history"], name="live-per-batch")
    counts = _live_after_each_load(vault).groupBy("batch_no").agg(F.count(F.lit(1)).alias("live_customers"))
    batches = spark.createDataFrame([(b,) for b in _batches(vault)], "batch_no int")
    return batches.join(counts, on="batch_no", how="left").select(
        "batch_no", F.coalesce("live_customers", F.lit(0)).cast("bigint").alias("live_customers")
    )


def customer_attributes_after_each_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer business satellite as it stood after each load, in one pass."""
    targets = ["customer_hub", "customer_esat_history", "customer_sat_history"]
    vault = loaded_vault(spark, source_dir, targets, name="attributes-per-batch")
    live = _live_after_each_load(vault)
    sat = stored(vault, "customer_sat_history", with_load=True)
    order = [F.col("last_updated").desc_nulls_last(), F.col("hd_customer"), F.col("dv_source")]
    versions = latest_after_each_load(sat, ["hk_customer"], order, LOAD_COLUMN, _batches(vault))
    hub = stored(vault, "customer_hub").select("hk_customer", "cust_no")
    return (
        live.join(versions, on=["batch_no", "hk_customer"], how="inner")
        .join(hub, on="hk_customer", how="inner")
        .select("batch_no", "hk_customer", "cust_no", *CUSTOMER_PAYLOAD, "last_updated", "dv_source")
    )


def current_state_copies(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """After each nightly load, a dated copy of every current-state view; one row per view and night.

    Copies of earlier nights stay as they are, and a night run again replaces
    its own. With the ``root`` of a lasting vault, only nights that load
    something and the last one are copied.
    """
    targets = sorted({t for _, ts in VIEWS.values() for t in ts})
    vault = open_vault(spark, source_dir, targets, name="dated-copies", root=root)
    copies, catalog, counts = VaultStore(spark, f"{vault.store.root}/_copies"), vault.catalog(), []
    views = {name: build for name, (build, _) in VIEWS.items()}
    batches = vault.batches(catalog)
    for batch_no in batches:
        # States are for the next run over a lasting vault; the views of nights caught up with are read from the loads.
        night = replace(vault, keep_current=root is not None and batch_no == batches[-1])
        if any(c.applied for c in run(night, upto=batch_no)) or batch_no == batches[-1]:
            date = max(i.loaded_at for (b, _), i in catalog.items() if b == batch_no)[:10]
            counts += [(view, batch_no, date, rows) for view, rows in write_copies(vault, views, copies, date).items()]
    return (spark.createDataFrame(counts, "view_name string, batch_no int, snapshot_date string, rows long")
            .withColumn("snapshot_date", F.col("snapshot_date").cast("date")))
