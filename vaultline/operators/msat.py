"""Multi-active satellite loader: several live members per parent key.

A member is the parent hash key plus one or more member-key columns (for
example a phone type). Members are compared one at a time with their latest
stored row ``p`` (newest load time; ties: deleted first, hashdiff, source):

* a staged row is appended live when the member has no ``p``, when ``p``'s
  hashdiff is NULL, or when it is later than ``p`` and ``p`` is deleted or
  has another hashdiff;
* a member whose ``p`` is live but which is missing from the stage gets
  ``p`` again, dated with the load's clock and marked deleted.

The stage must therefore be a **full snapshot**: a partial or empty extract
would mark every missing member as deleted. There is no high-water mark.
Member keys match null-safely, so a NULL member key is a member of its own.

Plan: the distinct staged rows and the latest stored row per member are brought
together by one window over the member. NULL keys group together, and where both
sides are dealt out by the parent key already, no row is shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.operators.clock import wall_clock
from vaultline.operators.sat import latest_versions, with_hashdiff


def msat(
    stage: DataFrame,
    hk: str,
    member_keys: Sequence[str],
    payload: Sequence[str],
    hashdiff_name: str,
    existing: DataFrame | None = None,
    as_of: Column | None = None,
    case_sensitive: bool = False,
    exclude: Iterable[str] = (),
    config: VaultConfig = DEFAULT,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Rows to append to a multi-active satellite for one full snapshot.

    ``as_of`` is the load's clock, used to date deletions; it must be later
    than every stored load time. Fix it once per load (for example the batch's
    run time); by default it is read once from the driver's clock.
    ``latest`` is the latest stored row per member when it is maintained
    beside the history; the history is then not ranked.
    """
    keys = [hk, *member_keys]
    staged = with_hashdiff(stage, keys, payload, hashdiff_name, case_sensitive, exclude, config)
    staged = staged.distinct()
    is_deleted = config.is_deleted
    if existing is None:
        return staged.withColumn(is_deleted, F.lit(False))
    if as_of is None:
        as_of = wall_clock()

    out_cols = staged.columns
    if latest is None:
        latest = latest_versions(
            existing.select(*out_cols, is_deleted), keys, hashdiff_name, config, deleted_first=True
        )
    stored = latest.select(*keys, F.struct(*out_cols, F.coalesce(is_deleted, F.lit(False)).alias(is_deleted)).alias("p"))
    rows = staged.select(*keys, F.struct(*out_cols).alias("s")).unionByName(stored, allowMissingColumns=True)
    member = Window.partitionBy(*keys)
    met = rows.withColumns({
        "p": F.first("p", ignorenulls=True).over(member),
        "present": F.count("s").over(member) > 0,
    })
    p_hd, p_deleted = F.col(f"p.{hashdiff_name}"), F.col(f"p.{is_deleted}")
    changed = (F.col(f"s.{config.ldts}") > F.col(f"p.{config.ldts}")) & (p_deleted | (F.col(f"s.{hashdiff_name}") != p_hd))
    # Inserts: staged rows that are new to their member. Tombstones: live members with no staged row.
    insert = F.col("s").isNotNull() & (F.col("p").isNull() | p_hd.isNull() | changed)
    gone = ~F.col("present") & ~p_deleted
    return met.filter(insert | gone).select(
        *[F.when(gone, as_of if c == config.ldts else F.col(f"p.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in out_cols],
        gone.alias(is_deleted),
    )
