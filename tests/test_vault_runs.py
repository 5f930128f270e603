"""Whole-vault runs: rebuild, rerun, next batch and restart agree with the nightly load."""

from collections import Counter

from pyspark.sql import functions as F

from vaultline.jobs.common import open_vault
from vaultline.plans.loading import (
    LoadStopped,
    full_refresh,
    generations_differ,
    load_next_batch,
    rerun_counts,
    run,
)
from vaultline.plans.model import TARGETS


def test_rebuild_rerun_next_batch_and_restart(spark, small):
    vault = open_vault(spark, small, TARGETS, name="runs")
    nightly = run(vault)
    appended = {(c.target, c.batch_no): c.rows for c in nightly}
    assert all(c.applied for c in nightly)
    assert ("phone_msat_history", 6) not in appended

    assert {r.target: r.rows_appended for r in rerun_counts(vault, 8).collect()} == {t.name: 0 for t in TARGETS}

    full_refresh(vault)
    for t in TARGETS:
        assert vault.store.generation(t.name) == 2
        diff = generations_differ(vault, t.name, 1, 2).first()
        assert (diff.only_old, diff.only_new) == (0, 0), t.name

    stepwise = open_vault(spark, small, TARGETS, name="runs-stepwise")
    run(stepwise, upto=7)
    step = {(c.target, c.batch_no): c.rows for c in load_next_batch(stepwise)}
    assert step == {k: v for k, v in appended.items() if k[1] == 8}

    resumed = open_vault(spark, small, TARGETS, name="runs-resumed")
    for budget in (3, 40):
        try:
            run(resumed, stop_after=budget)
        except LoadStopped:
            pass
    final = run(resumed)
    assert Counter({(c.target, c.batch_no): c.rows for c in final}) == Counter(appended)
    assert sum(c.applied for c in final) < len(final)


def test_published_views_follow_later_loads(spark, small):
    from vaultline.jobs.business import publish

    targets = ["customer_hub", "customer_esat_history", "customer_sat_history"]
    vault = open_vault(spark, small, targets, name="views")
    run(vault, upto=4)
    publish(vault)
    before = spark.table("current_customer_attributes").count()
    run(vault)
    after = spark.table("current_customer_attributes").count()
    from vaultline.jobs.business import customer_attributes

    assert after == customer_attributes(vault).count()
    assert before != after


def test_maintained_current_state_gives_the_same_history(spark, data_root):
    from dataclasses import replace

    from brute_force import replay
    from rowsets import rows_of

    source_dir = str(data_root / "odd")
    names = ["customer_sat_history", "phone_msat_history", "customer_esat_history", "order_line_link_esat_history"]
    vault = replace(open_vault(spark, source_dir, names, name="current-state"), keep_current=True)
    run(vault)
    for name in names:
        expected, _ = replay(source_dir, name)
        assert Counter(rows_of(vault.store.read(name))) == expected, name
        last = max(vault.store.loads(name))
        assert vault.store.read_current(name, last) is not None


def test_current_state_falls_back_to_history(spark, small):
    from dataclasses import replace

    from brute_force import replay
    from rowsets import rows_of

    names = ["customer_sat_history", "customer_esat_history"]
    plain = replace(open_vault(spark, small, names, name="state-fallback"), keep_current=False)
    run(plain, upto=4)
    run(replace(plain, keep_current=True))
    for name in names:
        expected, _ = replay(small, name)
        assert Counter(rows_of(plain.store.read(name))) == expected, name
        assert plain.store.read_current(name, 4) is None
        assert plain.store.read_current(name, 8) is not None


def test_a_run_of_many_loads_keeps_one_state(spark, small):
    vault = open_vault(spark, small, ["customer_sat_history"], name="one-state")
    run(vault, upto=3)
    assert [vault.store.read_current("customer_sat_history", b) is not None for b in (1, 2, 3)] == [False, False, True]


def _copied(spark, source_dir, tmp_path, **changed):
    """The extracts in a folder of their own, some tables replaced by the given rows."""
    for name in ("extract_log", "crm_customer", "erp_account"):
        df = changed.get(name, spark.read.parquet(f"{source_dir}/{name}.parquet"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_two_runs_commit_a_load_once(spark, small, monkeypatch):
    vault = open_vault(spark, small, ["customer_hub"], name="two-runs")
    store, rows = vault.store, spark.range(5).withColumnRenamed("id", "k")
    assert store.append("t", 1, rows).applied
    exists = type(store)._exists
    missed = []

    def late(self, path):  # the other run commits just after this one has looked
        if path.endswith("load_no=1") and not missed:
            missed.append(path)
            return False
        return exists(self, path)

    monkeypatch.setattr(type(store), "_exists", late)
    assert not store.append("t", 1, rows).applied
    assert store.read("t").count() == 5


def test_undelivered_source_holds_its_targets_until_it_arrives(spark, small, tmp_path):
    erp = spark.read.parquet(f"{small}/erp_account.parquet")
    source = _copied(spark, small, tmp_path / "late", erp_account=erp.where("batch_no < 8"))
    targets, root = ["customer_esat_history", "customer_sat_history"], str(tmp_path / "vault")
    vault = open_vault(spark, source, targets, root=root)
    run(vault)
    assert max(vault.store.loads("customer_esat_history")) == 7
    assert max(vault.store.loads("customer_sat_history")) == 8
    applied = [c for c in run(open_vault(spark, small, targets, root=root)) if c.applied]
    assert [(c.target, c.batch_no) for c in applied] == [("customer_esat_history", 8)]
    whole = open_vault(spark, small, targets)
    run(whole)
    assert vault.store.read(targets[0]).exceptAll(whole.store.read(targets[0])).isEmpty()


def test_views_follow_a_rebuild_and_a_failed_rebuild_is_not_continued(spark, small):
    from vaultline.jobs.business import publish

    vault = open_vault(spark, small, ["customer_hub", "customer_esat_history"], name="rebuilt")
    run(vault, upto=2)
    publish(vault)
    before = spark.table("current_customers").count()
    abandoned = vault.store.new_generation("customer_hub")
    full_refresh(vault)
    assert vault.store.generation("customer_hub") == abandoned + 1
    assert spark.table("current_customers").count() > before


def test_snapshot_cut_into_files_loads_like_one_file(spark, small, tmp_path):
    import pytest

    from vaultline.jobs.streams import CRM_EFFECTIVITY, crm_effectivity_from_stream
    from vaultline.sources.extracts import ExtractDir, batch_catalog
    from vaultline.sources.store import VaultStore
    from vaultline.streaming.loaders import LateSnapshotRows, extract_stream, load_streamed_snapshots

    crm = spark.read.parquet(f"{small}/crm_customer.parquet")
    source = _copied(spark, small, tmp_path / "parts", crm_customer=crm.repartition(4))
    extracts, store = ExtractDir(spark, source), VaultStore(spark, str(tmp_path / "vault"))
    catalog = batch_catalog(extracts)
    args = (store, CRM_EFFECTIVITY, extract_stream(extracts, "crm.customer", 1), lambda b: catalog[(b, "crm.customer")].loaded_at,
            str(tmp_path / "checkpoint"))
    assert load_streamed_snapshots(*args) == list(range(1, 9))
    expected = crm_effectivity_from_stream(spark, small)
    got = store.read(CRM_EFFECTIVITY.name)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert load_streamed_snapshots(*args) == []
    crm.where("batch_no = 3").limit(2).write.mode("append").parquet(f"{source}/crm_customer.parquet")
    with pytest.raises(LateSnapshotRows):
        load_streamed_snapshots(*args)


def test_streamed_snapshots_wait_until_complete(spark, small, tmp_path):
    from vaultline.jobs.streams import CRM_EFFECTIVITY, _logged, crm_effectivity_from_stream
    from vaultline.sources.extracts import ExtractDir
    from vaultline.sources.store import VaultStore
    from vaultline.streaming.loaders import extract_stream, load_streamed_snapshots

    crm, log = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("crm_customer", "extract_log"))
    log = log.withColumn("status", F.expr("if(batch_no = 3, 'partial', status)"))
    early = F.expr("batch_no NOT IN (3, 8) OR crc32(cust_no) % 2 = 0")  # half of two snapshots is missing
    source = _copied(spark, small, tmp_path / "source", crm_customer=crm.where(early), extract_log=log.where("batch_no < 8"))
    extracts, store = ExtractDir(spark, source), VaultStore(spark, str(tmp_path / "vault"))

    def load():
        logged = _logged(extracts, "crm.customer")
        return load_streamed_snapshots(store, CRM_EFFECTIVITY, extract_stream(extracts, "crm.customer"),
                                       lambda b: logged[b].loaded_at, str(tmp_path / "checkpoint"), logged)

    assert load() == [1, 2, 4, 5, 6, 7]
    crm.where("batch_no = 8").where(~F.coalesce(early, F.lit(False))).write.mode("append").parquet(f"{source}/crm_customer.parquet")
    log.where("batch_no = 8").write.mode("append").parquet(f"{source}/extract_log.parquet")
    assert load() == [8]
    whole = _copied(spark, small, tmp_path / "whole", crm_customer=crm.where("batch_no <> 3"), extract_log=log)
    got, expected = store.read(CRM_EFFECTIVITY.name), crm_effectivity_from_stream(spark, whole)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
