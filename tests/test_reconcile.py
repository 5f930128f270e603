"""Differences between the vault and its sources against plain Python."""

from collections import Counter, defaultdict

from brute_force import KEYS, SPECS, ZERO, batches_of, hdiff, replay_rows, stage
from rowsets import rows_of
from test_views_match_replay import Asc, latest
from vaultline.jobs.common import open_vault
from vaultline.plans.loading import run
from vaultline.plans.reconcile import ENTITIES, differences


def expected_differences(source_dir, batch=8, upto=8):
    expected = Counter()
    for entity, (effectivity, attributes) in ENTITIES.items():
        kind, sources, hk, payload, hashdiff, *member = SPECS[attributes]

        def key(r):
            return (r[hk], *[r.get(m) for m in member])

        delivered, described = set(), defaultdict(set)
        for source in SPECS[effectivity][1]:
            for r in stage(batches_of(source_dir, source)[batch], {hk: KEYS[hk]}):
                delivered.add(key(r))
                if source in sources:
                    described[key(r)].add(hdiff(r, payload))
        rows = [[r for r in replay_rows(source_dir, name)[0] if r["_load"] <= upto] for name in (effectivity, attributes)]
        live = {k for k, r in latest(rows[0], key, lambda r: (r["last_updated"], r["is_deleted"])).items() if not r["is_deleted"]}
        stored = latest(rows[1], key, lambda r: (r["last_updated"], r.get("is_deleted", False), Asc(r[hashdiff]), Asc(r["dv_source"])))
        for k in delivered | live:
            if k[0] == ZERO:
                continue
            difference = "missing" if k not in live else "surplus" if k not in delivered else None
            if difference is None and k in described and (k not in stored or stored[k][hashdiff] not in described[k]):
                difference = "changed"
            if difference:
                expected[(entity, k[0], k[1] if member else None, difference)] += 1
    return expected


def test_a_vault_that_lags_behind(spark, small):
    held = open_vault(spark, small, sorted({t for pair in ENTITIES.values() for t in pair}))
    run(held, upto=5)
    expected = expected_differences(small, upto=5)
    assert Counter(rows_of(differences(held, 8))) == expected
    assert {r[3] for r in expected} == {"missing", "surplus", "changed"}
