"""Erasing personal data from stored satellites without breaking later loads.

A satellite is insert-only, so erasing means writing its history anew: every
load goes into the next generation with the values of the given keys taken out,
and readers switch to it in one step. No row is added or removed. An erased row
has no hashdiff, which loaders read as never stored: whoever returns gets a new
version.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.loading import Vault, in_parallel, tables_changed
from vaultline.plans.model import Target, current_state

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Erased:
    """What one target holds after the erasure, and what of it was erased."""

    target: str
    rows: int
    erased_rows: int
    erased_keys: int
    #: Folders with earlier copies, written by other runs and left for the storage's owner to delete.
    left_behind: tuple[str, ...] = ()


def forget(vault: Vault, target: Target, keys: DataFrame) -> Erased:
    """Set hashdiff and payload to NULL in all stored rows of ``keys`` (one column, the target's hash key).

    Nothing is written if those rows hold no values any more. Otherwise every
    load is rewritten, the kept current state too, and replaced generations are
    removed as far as this run wrote them. Loads must not run meanwhile.
    """
    store, hk = vault.store, target.hk
    stored = store.read(target.name, with_load=True)
    if stored is None:
        return Erased(target.name, 0, 0, 0)
    blank = [c for c in (target.hashdiff, *target.payload, *(c for _, c in target.added_payload)) if c in stored.columns]
    gone = keys.select(hk).distinct().withColumn("__gone", F.lit(True))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(gone, hk, "left")

    hit = F.col("__gone").isNotNull()
    filled = F.greatest(*[F.col(c).isNotNull() for c in blank], F.lit(False))
    found = marked(stored).agg(F.count("*").alias("rows"), F.count_if(hit).alias("erased"), F.count_if(hit & filled).alias("filled"),
                               F.count_distinct(F.when(hit, F.col(hk))).alias("keys")).first()
    if found.filled:
        loads, schema = store.loads(target.name), store.schema(target.name)
        gen = store.new_generation(target.name)

        def rewrite(load: int) -> None:
            rows = marked(store.read_load(target.name, load))
            clean = [F.when(~hit, F.col(f.name)).alias(f.name) if f.name in blank else F.col(f.name) for f in schema]
            store.append(target.name, load, rows.select(*clean), gen, max_columns=[vault.config.ldts], tag=store.load_tag(target.name, load))

        # The first load records the schema that the others find.
        rewrite(loads[0])
        in_parallel([(lambda b=b: rewrite(b)) for b in loads[1:]], vault.parallelism)
        if vault.keep_current:
            store.write_current(target.name, loads[-1], current_state(target, store.read(target.name, gen=gen), vault.config), gen)
        store.publish_generation(target.name, gen)
        tables_changed(store)
    left = store.retire_generations(target.name)
    if left:
        _LOG.warning("earlier copies of %s remain in %s", target.name, ", ".join(left))
    return Erased(target.name, found.rows, found.erased, found["keys"], tuple(left))
