"""The raw vault of the four source systems: which extract feeds which target.

Every target is declared once here; the nightly load, the next-batch load,
the rebuild and the named jobs all read these declarations. Staging is the
same for every source: the load time is the row's ``load_ts`` and the record
source its ``src_system``, under the names the vault's settings give them; each target computes only the hash keys it
needs, so Catalyst prunes every other column from the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from vaultline.config import DEFAULT, VaultConfig
from vaultline.operators.esat import esat, latest_effectivity
from vaultline.operators.hub import hub, link
from vaultline.operators.msat import msat
from vaultline.operators.sat import latest_versions, sat
from vaultline.operators.staging import stage

# Hash keys of the vault and the business-key fields each one hashes, in order.
KEYS: dict[str, tuple[str, ...]] = {
    "hk_customer": ("cust_no",),
    "hk_order": ("order_id",),
    "hk_product": ("product_code",),
    "hk_account": ("account_no",),
    "hk_order_customer": ("order_id", "cust_no"),
    "hk_order_line": ("order_id", "line_no", "product_code"),
    "hk_account_customer": ("account_no", "cust_no"),
}


def metadata(config: VaultConfig = DEFAULT) -> dict[str, str]:
    """The derived metadata columns of every stage."""
    return {config.source: "src_system", config.ldts: "load_ts"}


@dataclass(frozen=True)
class Target:
    """One stored vault table and how each batch is loaded into it."""

    name: str
    kind: str  # hub, link, sat, msat or esat
    sources: tuple[str, ...]
    hk: str
    carried: tuple[str, ...] = ()  # hub business keys, or a link's hub keys
    payload: tuple[str, ...] = ()
    hashdiff: str | None = None
    member_keys: tuple[str, ...] = ()
    hash_inputs: Mapping[str, Column] | None = field(default=None, compare=False, hash=False)
    # Satellites: whether incremental loads apply the high-water mark.
    high_water_mark: bool = True
    # Satellites: payload columns added from a batch on, as (batch_no, column).
    added_payload: tuple[tuple[int, str], ...] = ()
    # Effectivity and multi-active satellites: date deletions by the run's own clock.
    wall_clock: bool = False
    # Satellites: whether letter case counts in the hashdiff, and payload columns left out of it.
    case_sensitive: bool = False
    unhashed: tuple[str, ...] = ()
    # Columns computed when staging, as for ``stage(derived=...)``.
    derived: Mapping[str, str] | None = field(default=None, compare=False, hash=False)
    # Hash keys and their fields, when they differ from the vault's standard keys.
    keys: Mapping[str, tuple[str, ...]] | None = field(default=None, compare=False, hash=False)

    def payload_for(self, batch_no: int) -> tuple[str, ...]:
        """The payload loaded with ``batch_no``: the base payload plus columns added so far."""
        return self.payload + tuple(c for b, c in self.added_payload if batch_no >= b)

    @property
    def reads_snapshots(self) -> bool:
        """Whether a key missing from a batch counts as deleted."""
        return self.kind in ("esat", "msat")

    @property
    def hash_keys(self) -> dict[str, tuple[str, ...]]:
        if self.keys is not None:
            return dict(self.keys)
        names = [self.hk] + [c for c in self.carried if c.startswith("hk_")]
        return {n: KEYS[n] for n in names}


def stage_for(target: Target, extract_batch: DataFrame, config: VaultConfig = DEFAULT) -> DataFrame:
    """Stage one delivered batch for ``target``: metadata, its hash keys and the ghost."""
    return stage(extract_batch, derived=metadata(config) | dict(target.derived or {}), hashed=target.hash_keys, config=config)


def rows_to_append(
    target: Target,
    stages: Sequence[DataFrame],
    existing: DataFrame | None,
    as_of: Column,
    config: VaultConfig = DEFAULT,
    batch_no: int | None = None,
    mark: Column | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """The loader of ``target`` applied to one batch's stages.

    ``mark`` is a satellite's known high-water mark (see ``VaultStore.max_value``);
    ``latest`` its maintained current state (see ``current_state``).
    """
    if target.kind == "hub":
        return hub(stages, target.hk, target.carried, existing, config)
    if target.kind == "link":
        return link(stages, target.hk, target.carried, existing, config)
    if target.kind == "esat":
        return esat(stages, target.hk, existing, as_of, config, latest=latest)
    (only,) = stages
    if target.kind == "sat":
        payload = target.payload if batch_no is None else target.payload_for(batch_no)
        return sat(only, target.hk, payload, target.hashdiff, existing,
                   high_water_mark_on=target.high_water_mark and config.high_water_mark, config=config,
                   case_sensitive=target.case_sensitive, exclude=target.unhashed, check_unique=config.check_unique,
                   hashdiff_columns=target.hash_inputs, mark=mark, latest=latest)
    if target.kind == "msat":
        return msat(only, target.hk, target.member_keys, target.payload, target.hashdiff,
                    existing, as_of, case_sensitive=target.case_sensitive, exclude=target.unhashed,
                    config=config, latest=latest)
    raise ValueError(f"unknown target kind {target.kind}")


def current_state(target: Target, rows: DataFrame, config: VaultConfig = DEFAULT) -> DataFrame:
    """The latest row per key of a satellite, for its loader to compare with and for views to show.

    ``rows`` may be the whole stored history or the previous current state
    together with the rows of one load: the latest of a union is the latest of
    the latest rows, so the state can be carried forward load by load.
    """
    if target.kind == "sat":
        return latest_versions(rows, [target.hk], target.hashdiff, config)
    if target.kind == "msat":
        keys = [target.hk, *target.member_keys]
        cols = [*keys, target.hashdiff, config.ldts, config.source, *target.payload, config.is_deleted]
        return latest_versions(rows.select(*cols), keys, target.hashdiff, config, deleted_first=True)
    if target.kind == "esat":
        cols = [target.hk, config.ldts, config.source, config.start_date, config.is_deleted]
        return latest_effectivity(rows.select(*cols), [target.hk], config)
    raise ValueError(f"{target.kind} targets keep no current state")


CRM, PHONE, ERP, PIM, ORDER, LINE = (
    "crm.customer", "crm.phone", "erp.account", "pim.product", "shop.order", "shop.order_line",
)

TARGETS: tuple[Target, ...] = (
    Target("customer_hub", "hub", (CRM, ERP), "hk_customer", ("cust_no",)),
    Target("order_hub", "hub", (ORDER, LINE), "hk_order", ("order_id",)),
    Target("product_hub", "hub", (PIM, LINE), "hk_product", ("product_code",)),
    Target("account_hub", "hub", (ERP,), "hk_account", ("account_no",)),
    Target("order_customer_link", "link", (ORDER,), "hk_order_customer", ("hk_order", "hk_customer")),
    Target("order_line_link", "link", (LINE,), "hk_order_line", ("hk_order", "hk_product")),
    Target("account_customer_link", "link", (ERP,), "hk_account_customer", ("hk_account", "hk_customer")),
    Target(
        "customer_sat_history", "sat", (CRM,), "hk_customer",
        payload=("full_name", "email", "segment", "credit_limit", "birth_date"),
        hashdiff="hd_customer",
    ),
    Target(
        "order_status_sat_history", "sat", (ORDER,), "hk_order",
        payload=("status", "total_amount", "currency"), hashdiff="hd_order",
    ),
    Target(
        "order_line_sat_history", "sat", (LINE,), "hk_order_line",
        payload=("quantity", "unit_price", "discount_pct"), hashdiff="hd_order_line",
    ),
    Target(
        "product_sat_history", "sat", (PIM,), "hk_product",
        payload=("product_name", "brand", "category", "unit_price", "weight_kg", "active"),
        hashdiff="hd_product",
    ),
    Target(
        "account_sat_history", "sat", (ERP,), "hk_account",
        payload=("currency", "payment_terms", "blocked", "balance"), hashdiff="hd_account",
    ),
    Target(
        "phone_msat_history", "msat", (PHONE,), "hk_customer",
        payload=("phone",), hashdiff="hd_phone", member_keys=("phone_type",),
    ),
    Target("customer_esat_history", "esat", (CRM, ERP), "hk_customer"),
    Target("order_esat_history", "esat", (ORDER,), "hk_order"),
    Target("order_customer_link_esat_history", "esat", (ORDER,), "hk_order_customer"),
    Target("order_line_link_esat_history", "esat", (LINE,), "hk_order_line"),
    Target("product_esat_history", "esat", (PIM,), "hk_product"),
    Target("account_esat_history", "esat", (ERP,), "hk_account"),
    Target("account_customer_link_esat_history", "esat", (ERP,), "hk_account_customer"),
)

#: Postal addresses as a satellite of their own: case counts in them, notes are kept but make no version.
CUSTOMER_ADDRESS = Target(
    "customer_address_sat_history", "sat", (CRM,), "hk_customer",
    payload=("street", "postcode", "city", "country", "notes"), hashdiff="hd_address",
    case_sensitive=True, unhashed=("notes",),
    derived={part: f"address.{part}" for part in ("street", "postcode", "city", "country")},
)

BY_NAME: dict[str, Target] = {t.name: t for t in (*TARGETS, CUSTOMER_ADDRESS)}


def target(name: str) -> Target:
    return BY_NAME[name]
