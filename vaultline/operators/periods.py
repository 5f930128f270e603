"""Validity periods: when each version of a parent's attributes held.

Presence and attributes are two histories of the same key, each valid from one
row to the next. Laid side by side in order of time they give, at every change
of either, what holds from then on. One shuffle by key does it, without
joining periods with periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.functions.keys import zero_key
from vaultline.operators.esat import latest_effectivity
from vaultline.operators.sat import latest_versions


def attribute_periods(
    esat: DataFrame, sat: DataFrame, hk: str, hashdiff: str, payload: Sequence[str], config: VaultConfig = DEFAULT
) -> DataFrame:
    """One row per longest period in which a key is live and has the same satellite row.

    ``valid_from`` is included, ``valid_to`` is not; an open period ends at
    the vault's end of time. Periods of a key never overlap. Rows that share a
    load time count as the loaders rank them, so only the first matters. The
    ghost key has no periods.
    """
    at, deleted = config.ldts, config.is_deleted
    present = latest_effectivity(esat.select(hk, at, config.source, config.start_date, deleted), [hk, at], config)
    versions = latest_versions(sat.select(hk, hashdiff, at, config.source, *payload), [hk, at], hashdiff, config)
    row = F.struct(at, *payload)
    events = present.select(hk, F.col(at).alias("at"), (~F.coalesce(deleted, F.lit(False))).alias("live"), F.lit(None).alias("row")).unionByName(
        versions.select(hk, F.col(at).alias("at"), F.lit(None).alias("live"), row.alias("row")))
    moments = events.where(F.col(hk) != zero_key(config)).groupBy(hk, "at").agg(
        F.max("live").alias("live"), F.first("row", ignorenulls=True).alias("row"))
    order = Window.partitionBy(hk).orderBy("at")
    state = moments.select(hk, "at", F.last("live", ignorenulls=True).over(order).alias("live"),
                           F.last("row", ignorenulls=True).over(order).alias("row"))
    # A period goes on where neither presence nor the satellite row changes.
    holds = F.coalesce(F.col("live") & F.col("row").isNotNull(), F.lit(False))
    same = holds.eqNullSafe(F.lag(holds).over(order)) & F.col(f"row.{at}").eqNullSafe(F.lag(f"row.{at}").over(order))
    starts = state.withColumns({"holds": holds, "same": same}).where("NOT same")
    end = F.coalesce(F.lead("at").over(order), F.lit(config.end_of_time).cast("timestamp_ntz"))
    return (starts.withColumn("valid_to", end).where("holds")
            .select(hk, F.col("at").alias("valid_from"), "valid_to", *[F.col(f"row.{c}").alias(c) for c in payload]))
