"""Comparing the current state of a loaded vault with what its sources delivered."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import zero_key
from vaultline.operators.sat import with_hashdiff
from vaultline.plans.loading import Vault, previous_state
from vaultline.plans.model import BY_NAME, Target, stage_for

#: What is compared: the target that says which keys are live, and the one that holds their attributes.
ENTITIES: dict[str, tuple[str, str]] = {
    "customer": ("customer_esat_history", "customer_sat_history"),
    "order": ("order_esat_history", "order_status_sat_history"),
    "order_line": ("order_line_link_esat_history", "order_line_sat_history"),
    "product": ("product_esat_history", "product_sat_history"),
    "account": ("account_esat_history", "account_sat_history"),
    "phone": ("phone_msat_history", "phone_msat_history"),
}


def _sightings(target: Target, rows: DataFrame, fingerprint, **flags) -> DataFrame:
    """Keys with a fingerprint and what a sighting of them means; flags not given are false."""
    member = F.col(target.member_keys[0]) if target.member_keys else F.lit(None)
    return rows.select(
        F.col(target.hk).alias("hash_key"), member.cast("string").alias("member"), fingerprint.cast("binary").alias("fingerprint"),
        *[F.lit(flags.get(f, False)).alias(f) for f in ("delivered", "live", "described", "stored")])


def _compared(vault: Vault, effectivity: Target, attributes: Target, batch_no: int) -> DataFrame:
    """All sightings of one entity's keys in a batch's extracts and in the vault."""
    config, found = vault.config, []
    for source in dict.fromkeys((*effectivity.sources, *attributes.sources)):
        described = source in attributes.sources
        staged = stage_for(attributes, vault.extracts.batch(source, batch_no), config) if described else stage_for(
            effectivity, vault.extracts.batch(source, batch_no), config)
        fingerprint = F.lit(None)
        if described:
            staged = with_hashdiff(staged, [attributes.hk, *attributes.member_keys], attributes.payload_for(batch_no), attributes.hashdiff,
                                   attributes.case_sensitive, attributes.unhashed, config, attributes.hash_inputs)
            fingerprint = F.col(attributes.hashdiff)
        found.append(_sightings(attributes, staged, fingerprint, delivered=source in effectivity.sources, described=described))
    for target, flag in ((effectivity, "live"), (attributes, "stored")):
        rows = previous_state(vault, target)
        if rows is None:
            continue
        if flag == "live":
            rows = rows.where(~F.coalesce(F.col(config.is_deleted), F.lit(False)))
        found.append(_sightings(target, rows, F.col(attributes.hashdiff) if flag == "stored" else F.lit(None), **{flag: True}))
    return reduce(DataFrame.unionByName, found).where(F.col("hash_key") != zero_key(config))


def differences(vault: Vault, batch_no: int, entities: Mapping[str, tuple[str, str]] = ENTITIES) -> DataFrame:
    """Keys whose current state is not what the extracts of ``batch_no`` say.

    Returns ``entity``, ``hash_key``, ``member`` (of multi-active satellites)
    and ``difference``: ``missing`` if the key was delivered but is not live,
    ``surplus`` if it is live but was not delivered, ``changed`` if none of its
    delivered rows has the attributes stored last. A key that only a source
    without attributes delivered is never ``changed``. Zero keys are left out.

    Extracts and vault meet in two aggregations instead of joins: the first
    counts equal fingerprints of a key as one before anything is shuffled, so
    a key that was delivered very often costs no more than others.
    """
    compared = [_compared(vault, BY_NAME[live], BY_NAME[described], batch_no).withColumn("entity", F.lit(entity))
                for entity, (live, described) in entities.items()]
    flags = [F.bool_or(f).alias(f) for f in ("delivered", "live", "described", "stored")]
    versions = reduce(DataFrame.unionByName, compared).groupBy("entity", "hash_key", "member", "fingerprint").agg(*flags)
    keys = (versions.withColumn("same", F.col("described") & F.col("stored"))
            .groupBy("entity", "hash_key", "member").agg(*flags, F.bool_or("same").alias("same")))
    difference = (F.when(F.col("delivered") & ~F.col("live"), "missing").when(F.col("live") & ~F.col("delivered"), "surplus")
                  .when(F.col("live") & F.col("described") & ~F.col("same"), "changed"))
    return keys.select("entity", "hash_key", "member", difference.alias("difference")).where("difference IS NOT NULL")
