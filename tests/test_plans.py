"""Physical plans of the loaders and views stay JVM-side and shuffle only on keys."""

import pytest

from vaultline.jobs import business
from vaultline.jobs.common import loaded_vault
from vaultline.operators.clock import timestamp_literal
from vaultline.plans.loading import stages_of
from vaultline.plans.model import BY_NAME, rows_to_append

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def vault(spark, small):
    targets = ["customer_hub", "customer_esat_history", "customer_sat_history", "phone_msat_history"]
    return loaded_vault(spark, small, targets, name="plans", upto=7)


@pytest.mark.parametrize("name", ["customer_hub", "customer_esat_history", "customer_sat_history",
                                  "phone_msat_history"])
def test_next_load_plan(vault, name):
    target = BY_NAME[name]
    existing = vault.store.read(name)
    delta = rows_to_append(target, stages_of(vault, target, 8), existing,
                           timestamp_literal("2026-01-01 08:30:00"), vault.config, 8)
    text = plan_text(delta)
    for op in FORBIDDEN:
        assert op not in text, op
    assert "EqualTo(batch_no,8)" in text
    if target.kind in ("sat", "msat", "esat", "hub"):
        assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["customer_esat_history", "customer_sat_history"])
def test_stage_and_history_are_shuffled_once(vault, name):
    conf, small_side = vault.spark.conf, "spark.sql.autoBroadcastJoinThreshold"
    usual = conf.get(small_side)
    conf.set(small_side, "-1")
    try:
        target = BY_NAME[name]
        text = plan_text(rows_to_append(target, stages_of(vault, target, 8), vault.store.read(name),
                                        timestamp_literal("2026-01-01 08:30:00"), vault.config, 8,
                                        mark=timestamp_literal("2020-01-01 00:00:00")))
    finally:
        conf.set(small_side, usual)
    assert text.count("Exchange hashpartitioning") == 2


def test_business_view_plan(vault):
    text = plan_text(business.customer_attributes(vault))
    for op in FORBIDDEN:
        assert op not in text, op
