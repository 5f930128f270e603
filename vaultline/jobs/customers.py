"""Customer products built on the loaded vault: dimension, change feed, merged keys, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import compared_text, zero_key
from vaultline.jobs.business import CUSTOMER_PAYLOAD, customer_attributes_after_each_load, latest_rows, live_customers_with_keys
from vaultline.jobs.common import loaded_vault, stored
from vaultline.operators.esat import latest_effectivity
from vaultline.operators.periods import attribute_periods
from vaultline.plans.erasure import forget
from vaultline.sources.extracts import ExtractDir, batch_catalog


def customer_dimension(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Customers with validity periods: what was known of each customer at any moment it was live.

    For reports that must show a customer as it was when something happened.
    The open periods (to the year 9999) are today's customers.
    """
    targets = ["customer_hub", "customer_esat_history", "customer_sat_history"]
    vault = loaded_vault(spark, source_dir, targets, name="customer-dimension", root=root)
    periods = attribute_periods(stored(vault, "customer_esat_history"), stored(vault, "customer_sat_history"),
                                "hk_customer", "hd_customer", CUSTOMER_PAYLOAD, vault.config)
    hub = stored(vault, "customer_hub").select("hk_customer", "cust_no")
    return periods.join(hub, "hk_customer").select("hk_customer", "cust_no", "valid_from", "valid_to", *CUSTOMER_PAYLOAD)


def changes_between_loads(states: DataFrame, batches: list[int], payload: list[str], key: str = "hk_customer") -> DataFrame:
    """What each load changed, from the rows as they stood after every load (``batch_no``).

    ``change`` is insert, update or delete; ``changed_columns`` lists what an
    update changed, by name. Values are compared as hashdiffs compare them, so
    letter case and outer spaces are no change. Deletes carry the last values.
    """
    batches = sorted(batches)
    place = F.array_position(F.lit(batches), F.col("batch_no"))
    compared = F.struct(*[compared_text(c, states.schema).alias(c) for c in payload])
    order = Window.partitionBy(key).orderBy("batch_no")
    rows = states.withColumns({"__place": place, "__now": compared})
    rows = rows.withColumns({"__before": F.lag(F.struct("__place", "__now")).over(order), "__next": F.lead("__place").over(order)})
    stays = F.coalesce(F.col("__before.__place") == F.col("__place") - 1, F.lit(False))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"__now.{c}").eqNullSafe(F.col(f"__before.__now.{c}")), F.lit(c)) for c in sorted(payload)]))
    arrived = F.when(~stays, F.struct(F.col("batch_no"), F.lit("insert").alias("change"), F.lit(None).cast("array<string>").alias("changed_columns")))
    changed = F.when(stays & (F.size(differ) > 0), F.struct(F.col("batch_no"), F.lit("update").alias("change"), differ.alias("changed_columns")))
    leaves = (F.col("__place") < len(batches)) & ~F.coalesce(F.col("__next") == F.col("__place") + 1, F.lit(False))
    following = F.get(F.lit(batches), F.col("__place").cast("int"))
    left = F.when(leaves, F.struct(following.alias("batch_no"), F.lit("delete").alias("change"), F.lit(None).cast("array<string>").alias("changed_columns")))
    feed = rows.withColumn("__change", F.explode(F.array_compact(F.array(F.coalesce(arrived, changed), left))))
    others = [c for c in states.columns if c not in ("batch_no", key)]
    return feed.select(F.col("__change.batch_no").cast("int").alias("batch_no"), key, "__change.change", "__change.changed_columns", *others)


def customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change feed for downstream systems: customers added, changed or removed by each load.

    Applying all loads in order gives today's customers.
    """
    states = customer_attributes_after_each_load(spark, source_dir).select("batch_no", "hk_customer", "cust_no", *CUSTOMER_PAYLOAD)
    batches = sorted({b for b, _ in batch_catalog(ExtractDir(spark, source_dir))})
    return changes_between_loads(states, batches, CUSTOMER_PAYLOAD)


def customer_same_as(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Which live customer keys are misspellings of another live one, as a link of the hub with itself.

    Keys are never cleaned when loaded, so 'c000000001 ' and 'C000000001' are two
    customers. A key that differs from its clean form (no outer spaces, upper
    case) is tied to the customer that has the clean form, if there is one.
    """
    vault = loaded_vault(spark, source_dir, ["customer_hub", "customer_esat_history"], name="same-as", root=root)
    live = live_customers_with_keys(vault).where(F.col("hk_customer") != zero_key(vault.config))
    roles = {role: live.select(*[F.col(c).alias(f"{role}_{c}") for c in ("hk_customer", "sk_customer", "cust_no")])
             for role in ("duplicate", "master")}
    clean = F.upper(F.trim("duplicate_cust_no"))
    pairs = roles["duplicate"].where(F.col("duplicate_cust_no") != clean).join(roles["master"], clean == F.col("master_cust_no"))
    key = F.unhex(F.md5(F.concat_ws(vault.config.key_separator, "duplicate_cust_no", "master_cust_no")))
    return pairs.select(key.alias("hk_same_as"), "*")


def forget_deleted(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Erase attributes and phone numbers of customers who are gone from every source.

    One row per satellite with its rows, those of gone customers and how many
    customers these are. Keys and load times stay, so later loads go on as before.
    """
    satellites = ["customer_sat_history", "phone_msat_history"]
    vault = loaded_vault(spark, source_dir, ["customer_esat_history", *satellites], name="forget", root=root)
    rows, is_latest = latest_rows(vault, "customer_esat_history")
    latest = rows if is_latest else latest_effectivity(rows, ["hk_customer"], vault.config)
    gone = latest.where(F.col(vault.config.is_deleted) & (F.col("hk_customer") != zero_key(vault.config))).select("hk_customer")
    found = [forget(vault, t, gone) for t in vault.targets if t.name in satellites]
    return spark.createDataFrame([(e.target, e.rows, e.erased_rows, e.erased_keys) for e in found],
                                 "target string, rows long, erased_rows long, erased_customers long")
