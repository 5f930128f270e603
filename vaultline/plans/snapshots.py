"""Dated copies of current-state views, for consumers that need yesterday's answer again."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.loading import Vault, in_parallel
from vaultline.sources.store import VaultStore


def _copy_name(view: str, date: str) -> str:
    return f"{view}/snapshot_date={date}"


def write_copies(vault: Vault, views: Mapping[str, Callable[[Vault], DataFrame]], copies: VaultStore, date: str) -> dict[str, int]:
    """Copy every view as it stands now under a date; returns rows per view.

    A copy written again replaces the one of that date in one step, and readers
    see either the old or the new one. Other dates are not touched.
    """
    def write(view: str) -> int:
        name = _copy_name(view, date)
        gen = copies.new_generation(name)
        rows = copies.append(name, 1, views[view](vault), gen).rows
        copies.publish_generation(name, gen)
        copies.retire_generations(name)
        return rows

    return dict(zip(views, in_parallel([(lambda v=v: write(v)) for v in views], vault.parallelism), strict=True))


def read_copies(copies: VaultStore, view: str, dates: list[str]) -> DataFrame:
    """A view's copies of several dates, told apart by ``snapshot_date``."""
    parts = [copies.read(_copy_name(view, d)).withColumn("snapshot_date", F.lit(d).cast("date")) for d in dates]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
