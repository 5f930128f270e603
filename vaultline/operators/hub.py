"""Hub and link loaders.

A hub stores each business key once, at its first sighting; a link does the
same for a relationship and carries the hash keys of the hubs it connects.
Both are insert-only: a load returns only the rows to append.

Plan: the stages are unioned and projected to the target's columns, reduced
to the earliest row per key (partial top-1 before the shuffle), and
anti-joined to the stored keys. The stored target is read for its key column
only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.operators.ranking import top_per_key


def _as_stages(stages: DataFrame | Sequence[DataFrame]) -> list[DataFrame]:
    if isinstance(stages, DataFrame):
        return [stages]
    return list(stages)


def first_sightings(
    stages: DataFrame | Sequence[DataFrame],
    key: str,
    carried: Sequence[str],
    config: VaultConfig = DEFAULT,
) -> DataFrame:
    """Earliest staged row per ``key`` by load time, then record source.

    The carried columns break remaining ties, so the result does not depend on
    partitioning.
    """
    cols = [key, *carried, config.ldts, config.source]
    union = None
    for s in _as_stages(stages):
        part = s.select(*cols)
        union = part if union is None else union.unionByName(part)
    union = union.filter(F.col(key).isNotNull())
    order = [F.col(config.ldts).asc_nulls_last(), F.col(config.source).asc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in carried]
    return top_per_key(union, [key], order)


def hub(
    stages: DataFrame | Sequence[DataFrame],
    hk: str,
    business_keys: Sequence[str],
    existing: DataFrame | None = None,
    config: VaultConfig = DEFAULT,
) -> DataFrame:
    """Rows to append to a hub: keys not yet stored, each at its first sighting."""
    new = first_sightings(stages, hk, list(business_keys), config)
    if existing is None:
        return new
    return new.join(existing.select(hk), on=hk, how="left_anti")


def link(
    stages: DataFrame | Sequence[DataFrame],
    hk: str,
    foreign_keys: Sequence[str],
    existing: DataFrame | None = None,
    config: VaultConfig = DEFAULT,
) -> DataFrame:
    """Rows to append to a link: relationships not yet stored, with their hub keys."""
    return hub(stages, hk, foreign_keys, existing, config)
