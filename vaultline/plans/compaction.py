"""Merging the small files that many loads leave behind."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from vaultline.plans.loading import Vault, in_parallel, tables_changed
from vaultline.plans.model import Target
from vaultline.sources.store import FILE_BYTES

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Compacted:
    """A target's stored rows, and the data files its readers open before and after."""

    target: str
    rows: int
    files_before: int
    files_after: int


def compact(vault: Vault, file_bytes: int = FILE_BYTES) -> list[Compacted]:
    """Merge the loads of every target and drop the kept states that no load reads any more.

    Tables, load numbers and what the next load appends stay as they are.
    Replaced files are removed if this run wrote them; those of earlier runs are
    logged for whoever looks after the storage. Loads must not run meanwhile.
    """
    store = vault.store

    def merge(target: Target) -> Compacted:
        before = store.data_files(target.name)
        store.compact(target.name, file_bytes)
        rows = sum(store.count_load(target.name, b) for b in store.loads(target.name))
        return Compacted(target.name, rows, before, store.data_files(target.name))

    found = in_parallel([(lambda t=t: merge(t)) for t in vault.targets], vault.parallelism)
    # Published views move to the merged files before the replaced ones go.
    tables_changed(store)
    for target in vault.targets:
        if left := store.retire_generations(target.name):
            _LOG.warning("earlier copies of %s remain in %s", target.name, ", ".join(left))
    return found
