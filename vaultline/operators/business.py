"""Business vault: current-state views over the insert-only raw vault.

Every view picks the latest row per key **before** testing ``is_deleted``;
testing first would let an old live row revive a deleted key.

* ``business_hub``: hub rows whose latest effectivity row is live. A key with
  no effectivity row is dropped; the ghost stays, since it is live.
* ``business_link``: link rows (ghost excluded) whose latest effectivity row
  is live and whose every hub is live, with each hub's business keys. A link
  with a missing hub key joins that hub's ghost and survives.
* ``business_sat``: each live parent joined to its latest satellite row (for
  multi-active satellites: each live member), ghost excluded.

These are lazy DataFrames: nothing is stored, and Catalyst optimizes the
whole chain of views as one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.functions.keys import integer_key, natural_key, zero_key
from vaultline.operators.esat import latest_effectivity
from vaultline.operators.sat import latest_versions


def live_keys(
    esat: DataFrame, hk: str, config: VaultConfig = DEFAULT, esat_is_latest: bool = False
) -> DataFrame:
    """Keys whose latest effectivity row is not deleted.

    ``esat_is_latest`` says that ``esat`` already holds one latest row per key
    (a maintained current state), so no ranking of the history is needed.
    """
    cols = [hk, config.ldts, config.source, config.start_date, config.is_deleted]
    latest = esat.select(*cols) if esat_is_latest else latest_effectivity(esat.select(*cols), [hk], config)
    return latest.filter(~F.coalesce(F.col(config.is_deleted), F.lit(False))).select(hk)


def _derived_key_name(hk: str, prefix: str) -> str:
    lowered = hk.lower()
    return prefix + (lowered[3:] if lowered.startswith("hk_") else lowered)


def business_keys_of(hub: DataFrame, hk: str, config: VaultConfig = DEFAULT) -> list[str]:
    """A hub's business-key columns: all but its hash key and metadata, whatever their names."""
    skip = {hk.lower(), config.ldts.lower(), config.source.lower()}
    return [c for c in hub.columns if c.lower() not in skip]


def business_hub(
    hub: DataFrame,
    esat: DataFrame,
    hk: str,
    natural_key_on: bool | None = None,
    integer_key_on: bool | None = None,
    config: VaultConfig = DEFAULT,
    esat_is_latest: bool = False,
) -> DataFrame:
    """Live hub rows, optionally with readable (``nk_``) and integer (``sk_``) keys."""
    live = hub.join(live_keys(esat, hk, config, esat_is_latest), on=hk, how="left_semi")
    nk_on = config.natural_key if natural_key_on is None else natural_key_on
    sk_on = config.integer_key if integer_key_on is None else integer_key_on
    if not (nk_on or sk_on):
        return live
    bks = business_keys_of(hub, hk, config)
    extra = []
    if nk_on:
        extra.append(natural_key(bks, hub.schema, config).alias(_derived_key_name(hk, "nk_")))
    if sk_on:
        extra.append(integer_key(bks, hub.schema, config).alias(_derived_key_name(hk, "sk_")))
    rest = [c for c in live.columns if c != hk]
    return live.select(F.col(hk), *extra, *[F.col(c) for c in rest])


@dataclass(frozen=True)
class HubRef:
    """One hub of a business link: its business hub, its key, and the link column naming it.

    ``prefix`` goes before the hub's column names, so one hub can play several
    roles in a link, such as billing and shipping customer.
    """

    business_hub: DataFrame
    hk: str
    fk: str | None = None
    prefix: str = ""

    @property
    def link_column(self) -> str:
        return self.fk or self.hk


def business_link(
    link: DataFrame,
    esat: DataFrame,
    hk: str,
    hubs: Sequence[HubRef],
    config: VaultConfig = DEFAULT,
    esat_is_latest: bool = False,
) -> DataFrame:
    """Live relationships whose hubs are all live, with each hub's keys.

    Output: the link key; per hub its key, any ``nk_``/``sk_`` keys and its
    business keys (a name repeated by a later hub is taken from the first);
    then the link's own load time and source.
    """
    current = link.filter(F.col(hk) != zero_key(config)).join(
        live_keys(esat, hk, config, esat_is_latest), on=hk, how="left_semi"
    )
    out = current.alias("l")
    selected = [F.col(f"l.{hk}").alias(hk)]
    own = {hk.lower(), config.ldts.lower(), config.source.lower()}
    seen = set(own)
    for i, ref in enumerate(hubs):
        alias = f"h{i}"
        bh = ref.business_hub.alias(alias)
        out = out.join(bh, F.col(f"l.{ref.link_column}") == F.col(f"{alias}.{ref.hk}"), "inner")
        if ref.link_column.lower() not in seen:
            selected.append(F.col(f"l.{ref.link_column}").alias(ref.link_column))
            seen.add(ref.link_column.lower())
        for c in ref.business_hub.columns:
            name = ref.prefix + c
            if c.lower() in own | {ref.hk.lower()} or name.lower() in seen:
                continue
            seen.add(name.lower())
            selected.append(F.col(f"{alias}.{c}").alias(name))
    selected += [F.col(f"l.{config.ldts}").alias(config.ldts), F.col(f"l.{config.source}").alias(config.source)]
    return out.select(*selected)


def business_sat(
    parent: DataFrame,
    sat: DataFrame,
    hk: str,
    hashdiff: str | Sequence[str] | None = None,
    member_keys: Sequence[str] | None = None,
    ldts: str | None = None,
    config: VaultConfig = DEFAULT,
    sat_is_latest: bool = False,
) -> DataFrame:
    """Latest attributes of each live parent (or live member), ghost excluded.

    ``hashdiff`` names the hashdiff column(s) to hide; by default every
    ``hd_`` column. ``is_deleted`` is never output and is tested only for
    multi-active satellites (when ``member_keys`` is given). ``sat_is_latest``
    says that ``sat`` already holds one latest row per key or member (a kept
    current state), so the history is not ranked.
    """
    members = list(member_keys or [])
    order_ts = ldts or config.ldts
    if hashdiff is None:
        hd_cols = [c for c in sat.columns if c.lower().startswith("hd_")]
    else:
        hd_cols = [hashdiff] if isinstance(hashdiff, str) else list(hashdiff)
    cfg = config if order_ts == config.ldts else replace(config, ldts=order_ts)
    latest = sat if sat_is_latest else latest_versions(sat, [hk, *members], hd_cols[0], cfg, deleted_first=bool(members))
    if members:
        latest = latest.filter(~F.coalesce(F.col(config.is_deleted), F.lit(False)))
    hidden = {c.lower() for c in hd_cols} | {config.is_deleted.lower()}
    meta = {config.ldts.lower(), config.source.lower()}
    key_lower = {hk.lower(), *[m.lower() for m in members]}
    payload = [c for c in sat.columns if c.lower() not in hidden | meta | key_lower]

    parent_cols = [c for c in parent.columns if c.lower() not in meta]
    latest = latest.filter(F.col(hk) != zero_key(config)).alias("s")
    par = parent.select(*parent_cols).alias("p")
    joined = par.join(latest, F.col(f"p.{hk}") == F.col(f"s.{hk}"), "inner")
    return joined.select(
        *[F.col(f"p.{c}").alias(c) for c in parent_cols],
        *[F.col(f"s.{m}").alias(m) for m in members],
        *[F.col(f"s.{c}").alias(c) for c in payload],
        F.col(f"s.{config.ldts}").alias(config.ldts),
        F.col(f"s.{config.source}").alias(config.source),
    )
