"""Merging stored loads changes no row and no later load."""

from collections import Counter

import pytest
from brute_force import replay_rows
from rowsets import rows_of

from vaultline.jobs.common import open_vault, stored
from vaultline.plans.compaction import compact
from vaultline.plans.loading import run
from vaultline.sources.store import VaultStore

NAMES = ["account_hub", "account_sat_history", "phone_msat_history", "account_esat_history"]


def contents(vault, name):
    return Counter(rows_of(stored(vault, name, with_load=True)))


def test_rows_loads_and_later_batches_stay(spark, small, tmp_path, monkeypatch):
    vault = open_vault(spark, small, NAMES, root=str(tmp_path))
    run(vault, upto=5)
    before = {n: contents(vault, n) for n in NAMES}

    # A stop just before readers switch over leaves the old files in use.
    with monkeypatch.context() as patched:
        patched.setattr(VaultStore, "publish_generation", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            vault.store.compact("account_hub")
    assert contents(vault, "account_hub") == before["account_hub"]

    found = {c.target: c for c in compact(vault)}
    for name in NAMES:
        assert contents(vault, name) == before[name]
        assert found[name].rows == before[name].total() and found[name].files_after == 1 <= found[name].files_before
        assert contents(vault, name) == Counter(rows_of(VaultStore(spark, str(tmp_path)).read(name, with_load=True)))
        assert [n for n in vault.store._list(vault.store.target_path(name)) if n.startswith("g0")] == [
            f"g{vault.store.generation(name):06d}"]
    generations = {n: vault.store.generation(n) for n in NAMES}
    assert [(c.rows, c.files_after) for c in compact(vault)] == [(found[n].rows, 1) for n in NAMES]
    assert {n: vault.store.generation(n) for n in NAMES} == generations

    early = Counter(rows_of(vault.store.read("account_sat_history", upto=2, with_load=True)))
    assert early == Counter(r for r in before["account_sat_history"].elements() if r[-1] <= 2)
    run(vault)  # skips the merged loads and adds to them
    compact(vault)
    for name in NAMES:
        rows, columns = replay_rows(small, name)
        assert contents(vault, name) == Counter((*[r.get(c) for c in columns], r["_load"]) for r in rows)


def test_files_follow_the_size_of_the_data(spark, tmp_path):
    store = VaultStore(spark, str(tmp_path))
    for load in range(1, 7):
        store.append("t", load, spark.range(3000, numPartitions=4).selectExpr("id % 2 AS k", f"id * {load} AS v"))
    store.compact("t", file_bytes=20_000)
    parts = store.data_files("t")
    assert 1 < parts < 24
    sizes = [r["count"] for r in store.read("t").groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 18_000 and max(sizes) < 2.5 * 18_000 / parts
