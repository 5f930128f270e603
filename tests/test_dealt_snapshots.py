"""Snapshots dealt out once: same stored rows as target by target, and no second shuffle."""

import pytest

from vaultline.jobs.common import open_vault
from vaultline.operators.clock import timestamp_literal
from vaultline.plans import dealing, loading
from vaultline.plans.model import BY_NAME, current_state, rows_to_append

NAMES = ["order_line_link", "order_line_sat_history", "order_line_link_esat_history", "phone_msat_history"]


def test_dealt_loads_store_the_same_rows_without_another_shuffle(spark, small, monkeypatch):
    monkeypatch.setattr(dealing, "BUCKET_BYTES", 8 << 10)
    dealt, alone = (open_vault(spark, small, NAMES, name=n) for n in ("dealt", "alone"))
    loading.run(dealt, upto=3)
    catalog = alone.catalog()
    for name in NAMES:
        for b in (1, 2, 3):
            loading.load_target(alone, BY_NAME[name], b, catalog)
        a, b = (v.store.read(name, with_load=True) for v in (dealt, alone))
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).isEmpty()

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with loading.dealt_snapshots(dealt) as snapshots:
            for name in NAMES[:3]:
                t = BY_NAME[name]
                assert snapshots.buckets(t).count > 1
                stored = dealt.store.read_dealt(name)
                clock = timestamp_literal(loading.clock_of(t, 4, catalog))
                rows = rows_to_append(t, snapshots.stages(t, 4), stored, clock, batch_no=4, mark=clock)
                rows.collect()
                assert "ENSURE_REQUIREMENTS" not in rows._jdf.queryExecution().executedPlan().toString(), name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.fixture
def plans(spark, monkeypatch):
    """Plans of all frames of appended rows and kept states, made without broadcasts, and snapshots in many buckets."""
    monkeypatch.setattr(dealing, "BUCKET_BYTES", 8 << 10)
    made = []

    def watched(build):
        def run(*args, **kwargs):
            rows = build(*args, **kwargs)
            rows.collect()
            made.append(rows._jdf.queryExecution().executedPlan().toString())
            return rows

        return run

    for name in ("rows_to_append", "current_state"):
        monkeypatch.setattr(loading, name, watched(getattr(loading, name)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield made
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_state_is_carried_forward_without_a_shuffle(spark, small, plans):
    vault = open_vault(spark, small, ["order_line_link_esat_history"], name="carried")
    loading.run(vault, upto=2)
    loading.load_next_batch(vault)
    assert len(plans) == 5  # three loads, two states
    assert not [p for p in plans if "ENSURE_REQUIREMENTS" in p]
    t = BY_NAME["order_line_link_esat_history"]
    state = vault.store.read_current(t.name, 3)
    expected = current_state(t, vault.store.read(t.name))
    assert state.count() == expected.count() > 0
    assert state.exceptAll(expected).isEmpty()


def test_a_rerun_compares_dealt_rows(spark, small, plans):
    vault = open_vault(spark, small, NAMES[:3], name="rerun-dealt")
    loading.run(vault, upto=2)
    plans.clear()
    assert [r.rows_appended for r in loading.rerun_counts(vault, 2).collect()] == [0, 0, 0]
    assert len(plans) == 3
    assert not [p for p in plans if "ENSURE_REQUIREMENTS" in p]


def test_snapshots_are_sent_without_their_hash_key(spark, small, monkeypatch):
    monkeypatch.setattr(dealing, "BUCKET_BYTES", 8 << 10)
    vault = open_vault(spark, small, NAMES[:1], name="keys-after-shuffle")
    with loading.dealt_snapshots(vault) as snapshots:
        (stage,) = snapshots.stages(BY_NAME[NAMES[0]], 1)
        plan = stage._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning"):plan.index("== Initial Plan ==")]
    assert "AS hk_order_line" in plan and "AS hk_order_line" not in shuffled


def test_members_meet_their_stored_rows_without_a_shuffle(spark, small, plans, monkeypatch):
    monkeypatch.setattr(dealing, "BUCKET_BYTES", 1 << 10)
    vault = open_vault(spark, small, ["phone_msat_history"], name="members")
    loading.run(vault, upto=2)
    assert len(plans) == 3  # two loads, one state
    assert not [p for p in plans if "ENSURE_REQUIREMENTS" in p]


def test_views_bring_hubs_of_several_sources_and_effectivity_together_unshuffled(spark, small, plans):
    from vaultline.jobs.business import live_customers, live_orders

    vault = open_vault(spark, small, ["customer_hub", "customer_esat_history", "order_hub", "order_esat_history"], name="live")
    loading.run(vault, upto=2)
    for view in (live_customers(vault), live_orders(vault)):
        assert view.count() > 1
        assert "ENSURE_REQUIREMENTS" not in view._jdf.queryExecution().executedPlan().toString()
