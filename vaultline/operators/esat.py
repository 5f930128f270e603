"""Effectivity satellite loader: when a hub or link key is present or deleted.

The stages of one load together must be a **full snapshot** of the key: a
key missing from every stage is treated as deleted, so a partial or empty
extract closes every interval it does not mention. Deletions are dated with
the load's clock ``as_of`` (the source does not say when a row vanished).

For each key, ``s`` is its first staged row by load time then source, and
``p`` its latest stored row (newest load time; ties: deleted first):

============  ========  ==================================================
stored ``p``  staged    appended (ldts, source, start, end, deleted)
============  ========  ==================================================
none          present   s.ldts, s.source, s.ldts, end of time, false
live          absent    as_of, p.source, p.ldts, as_of, true
deleted       present   s.ldts if later than p.ldts else as_of, s.source,
                        s.ldts, end of time, false
============  ========  ==================================================

Live-and-present and deleted-and-absent append nothing, and stored end dates
are never updated, so the current state is always the latest row.

The loader never reads the hub or link, so both can load in parallel.
Plan: first row per key over the unioned stages and the latest stored row per
key, brought together by grouping. NULL keys group together, and both sides are
dealt out by key already, so no row is shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.operators.clock import wall_clock
from vaultline.operators.hub import _as_stages
from vaultline.operators.ranking import top_per_key


def latest_effectivity(
    existing: DataFrame, keys: Sequence[str], config: VaultConfig = DEFAULT
) -> DataFrame:
    """Latest stored effectivity row per key: newest load time, ties deleted first."""
    order = [
        F.col(config.ldts).desc_nulls_last(),
        F.col(config.is_deleted).desc_nulls_last(),
        F.col(config.source).asc_nulls_last(),
        F.col(config.start_date).desc_nulls_last(),
    ]
    return top_per_key(existing, keys, order)


def first_staged(
    stages: DataFrame | Sequence[DataFrame], keys: Sequence[str], config: VaultConfig = DEFAULT
) -> DataFrame:
    """First staged row per key over all stages, by load time then record source."""
    cols = [*keys, config.ldts, config.source]
    union = None
    for s in _as_stages(stages):
        part = s.select(*cols)
        union = part if union is None else union.unionByName(part)
    order = [F.col(config.ldts).asc_nulls_last(), F.col(config.source).asc_nulls_last()]
    return top_per_key(union, keys, order)


def esat(
    stages: DataFrame | Sequence[DataFrame],
    hk: str | Sequence[str],
    existing: DataFrame | None = None,
    as_of: Column | None = None,
    config: VaultConfig = DEFAULT,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Rows to append to an effectivity satellite for one snapshot load.

    ``hk`` may be one key column or several; keys match null-safely, so a
    NULL key never suppresses the rows of other keys. ``latest`` is the
    latest stored row per key when it is maintained beside the history; the
    history is then not ranked.
    """
    keys = [hk] if isinstance(hk, str) else list(hk)
    end_of_time = F.lit(config.end_of_time).cast("timestamp_ntz")
    first = first_staged(stages, keys, config)
    ldts, src = config.ldts, config.source
    start, end, deleted = config.start_date, config.end_date, config.is_deleted
    if existing is None:
        return first.select(
            *keys,
            F.col(ldts),
            F.col(src),
            F.col(ldts).alias(start),
            end_of_time.alias(end),
            F.lit(False).alias(deleted),
        )
    if as_of is None:
        as_of = wall_clock()

    if latest is None:
        latest = latest_effectivity(existing.select(*keys, ldts, src, start, deleted), keys, config)
    else:
        latest = latest.select(*keys, ldts, src, start, deleted)
    s = first.select(*keys, F.struct(ldts, src).alias("s"))
    p = latest.select(*keys, F.struct(ldts, src, deleted).alias("p"))
    joined = s.unionByName(p, allowMissingColumns=True).groupBy(*keys).agg(
        F.first("s", ignorenulls=True).alias("s"), F.first("p", ignorenulls=True).alias("p")
    )

    s_present, p_present = F.col("s").isNotNull(), F.col("p").isNotNull()
    p_deleted = F.coalesce(F.col(f"p.{deleted}"), F.lit(False))
    s_ldts, p_ldts = F.col(f"s.{ldts}"), F.col(f"p.{ldts}")

    opened = s_present & ~p_present
    closed = ~s_present & p_present & ~p_deleted
    reopened = s_present & p_present & p_deleted

    new_ldts = (
        F.when(opened, s_ldts)
        .when(closed, as_of)
        .otherwise(F.when(s_ldts > p_ldts, s_ldts).otherwise(as_of))
    )
    return joined.filter(opened | closed | reopened).select(
        *keys,
        new_ldts.alias(ldts),
        F.when(closed, F.col(f"p.{src}")).otherwise(F.col(f"s.{src}")).alias(src),
        F.when(closed, p_ldts).otherwise(s_ldts).alias(start),
        F.when(closed, as_of).otherwise(end_of_time).alias(end),
        closed.alias(deleted),
    )
