"""Shared pieces of the named jobs.

A job takes a Spark session and the directory holding the source extracts
and returns a DataFrame. Jobs that load history build a vault in a fresh
folder under the session's shared checkpoint root. The nightly load and the
current-state views also take the ``root`` of a vault that lasts between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vaultline.config import DEFAULT, VaultConfig
from vaultline.plans.loading import Vault, run
from vaultline.plans.model import BY_NAME, Target
from vaultline.sources.extracts import ExtractDir
from vaultline.sources.scratch import new_workspace
from vaultline.sources.store import VaultStore


def open_vault(
    spark: SparkSession,
    source_dir: str,
    targets: Sequence[Target | str],
    name: str = "vault",
    root: str | None = None,
    config: VaultConfig = DEFAULT,
) -> Vault:
    """A vault of the given targets fed by the extracts in ``source_dir``.

    ``root`` names the folder of a lasting vault, whose stored loads are kept;
    without it the vault is new and empty. ``config`` holds for everything in it:
    staging, loads and views.
    """
    resolved = tuple(BY_NAME[t] if isinstance(t, str) else t for t in targets)
    store = VaultStore(spark, root or new_workspace(spark, name))
    return Vault(store, ExtractDir(spark, source_dir), resolved, config)


def loaded_vault(
    spark: SparkSession,
    source_dir: str,
    targets: Sequence[Target | str],
    name: str = "vault",
    upto: int | None = None,
    root: str | None = None,
    config: VaultConfig = DEFAULT,
) -> Vault:
    """A vault with every batch (up to ``upto``) loaded; a lasting one at ``root`` loads only what is new."""
    vault = open_vault(spark, source_dir, targets, name, root, config)
    run(vault, upto=upto)
    return vault


def stored(vault: Vault, target: str, upto: int | None = None, with_load: bool = False) -> DataFrame:
    """A stored target (never None: a missing target reads as an empty table)."""
    df = vault.store.read(target, upto=upto, with_load=with_load)
    if df is None:
        schema = vault.store.schema(target)
        if schema is None:
            raise LookupError(f"target {target} holds no rows")
        return vault.spark.createDataFrame([], schema)
    return df


def extracts(spark: SparkSession, source_dir: str) -> ExtractDir:
    return ExtractDir(spark, source_dir)
