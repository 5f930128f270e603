"""Every stored target equals a plain-Python replay of the same loads."""

from collections import Counter

import pytest
from brute_force import SPECS, replay
from rowsets import rows_of

from vaultline.jobs import raw

@pytest.mark.parametrize("name", sorted(SPECS))
def test_target_matches_replay(spark, small, name):
    expected, cols = replay(small, name)
    job = getattr(raw, name)
    got = job(spark, small)
    assert got.columns == cols
    assert Counter(rows_of(got)) == expected


@pytest.mark.parametrize("name", ["customer_sat_history", "customer_esat_history", "phone_msat_history",
                                  "order_line_link_esat_history", "product_hub"])
def test_target_matches_replay_medium(spark, medium, name):
    expected, _ = replay(medium, name)
    got = getattr(raw, name)(spark, medium)
    assert Counter(rows_of(got)) == expected


def test_no_mark_variant_matches_replay(spark, small):
    expected, _ = replay(small, "customer_sat_history", mark=False)
    got = raw.customer_sat_history_no_mark(spark, small)
    assert Counter(rows_of(got)) == expected


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


@pytest.mark.parametrize("name", sorted(SPECS))
def test_target_matches_replay_on_odd_rows(spark, odd, name):
    expected, _ = replay(odd, name)
    assert Counter(rows_of(getattr(raw, name)(spark, odd))) == expected
