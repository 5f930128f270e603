"""vaultline: a Data Vault toolkit built on Spark DataFrames.

Stage source extracts with deterministic hash keys, load them into
insert-only hubs, links and satellites (including multi-active and
effectivity satellites that detect deleted and returning records), and read
current-state business views back out. Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
optimizes whole loads and views as single plans.
"""

from vaultline.config import DEFAULT, VaultConfig
from vaultline.functions import (
    hash_columns,
    hashdiff,
    integer_key,
    natural_key,
    surrogate_key,
    to_text,
)
from vaultline.operators import (
    HubRef,
    business_hub,
    business_link,
    business_sat,
    esat,
    ghost_record,
    hub,
    link,
    msat,
    sat,
    stage,
    with_ghost,
)

__all__ = [
    "DEFAULT",
    "HubRef",
    "VaultConfig",
    "business_hub",
    "business_link",
    "business_sat",
    "esat",
    "ghost_record",
    "hash_columns",
    "hashdiff",
    "hub",
    "integer_key",
    "link",
    "msat",
    "natural_key",
    "sat",
    "stage",
    "surrogate_key",
    "to_text",
    "with_ghost",
]
