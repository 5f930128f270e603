"""Customer dimension, change feed, archive load, own settings, erasure and audit against plain Python."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from brute_force import ZERO, batches_of, hdiff, hkey, ikey, log, nkey, norm, read, replay_rows, sat_load, stage
from rowsets import rows_of
from test_views_match_replay import CUSTOMER_PAYLOAD, Asc, expected_attributes, latest, live

from vaultline.jobs import business, customers, raw
from vaultline.jobs.common import loaded_vault, open_vault, stored
from vaultline.operators.sat import UniqueKeyViolation
from vaultline.plans.audit import orphans
from vaultline.plans.erasure import forget
from vaultline.plans.loading import run
from vaultline.plans.metrics import record_loads
from vaultline.plans.model import BY_NAME
from vaultline.plans.snapshots import read_copies
from vaultline.sources.store import VaultStore

END = dt.datetime(9999, 12, 31)


def by_customer(source_dir, name):
    found = defaultdict(list)
    for r in replay_rows(source_dir, name)[0]:
        found[r["hk_customer"]].append(r)
    return found


def test_customer_dimension(spark, small):
    esat, sat = by_customer(small, "customer_esat_history"), by_customer(small, "customer_sat_history")
    names = {r["hk_customer"]: r["cust_no"] for r in replay_rows(small, "customer_hub")[0]}
    expected = Counter()
    for key in set(esat) & set(sat) - {ZERO}:
        moments = sorted({r["last_updated"] for r in esat[key] + sat[key]})
        periods, before = [], None
        for at, until in zip(moments, [*moments[1:], END], strict=True):
            seen = [r for r in esat[key] if r["last_updated"] <= at]
            versions = [r for r in sat[key] if r["last_updated"] <= at]
            alive = seen and not max(seen, key=lambda r: (r["last_updated"], r["is_deleted"]))["is_deleted"]
            now = latest(versions, lambda r: 0, lambda r: (r["last_updated"], Asc(r["hd_customer"]), Asc(r["dv_source"])))[0] if alive and versions else None
            if now is not None and now is before:
                periods[-1][1] = until
            elif now is not None:
                periods.append([at, until, now])
            before = now
        expected.update((key, names[key], a, b, *[r[c] for c in CUSTOMER_PAYLOAD]) for a, b, r in periods)
    got = rows_of(customers.customer_dimension(spark, small))
    assert Counter(got) == expected
    assert Counter((r[0], r[1], *r[4:]) for r in got if r[3] == END) == Counter(r[:7] for r in expected_attributes(small))


def test_customer_changes(spark, small):
    expected, before = Counter(), {}
    for batch in range(1, 9):
        now = {r[0]: r for r in expected_attributes(small, batch)}
        for key in set(before) | set(now):
            row = (now.get(key) or before[key])[1:7]
            if key not in before or key not in now:
                expected[(batch, key, "insert" if key in now else "delete", None, *row)] += 1
                continue
            differ = sorted(c for c, x, y in zip(CUSTOMER_PAYLOAD, now[key][2:], before[key][2:]) if norm(x) != norm(y))
            if differ:
                expected[(batch, key, "update", tuple(differ), *row)] += 1
        before = now
    got = Counter((*r[:3], r[3] and tuple(r[3]), *r[4:]) for r in rows_of(customers.customer_changes(spark, small)))
    assert got == expected and len({r[2] for r in got}) == 3


def test_order_archive_in_one_load(spark, small):
    target = BY_NAME["order_status_sat_history"]
    rows = {}
    for r in stage(read(small, "shop_order"), {"hk_order": ("order_id",)}):
        place = (r["hk_order"], r["last_updated"])
        if place not in rows or (r.get("batch_no") or 0) > (rows[place].get("batch_no") or 0):
            rows[place] = r
    expected, before = Counter(), {}
    for (key, at), r in sorted(rows.items()):
        digest = hdiff(r, target.payload)
        if before.get(key) != digest:
            expected[(key, digest, at, r["dv_source"], *[r.get(c) for c in target.payload])] += 1
        before[key] = digest
    assert Counter(rows_of(raw.order_status_sat_from_archive(spark, small))) == expected


def test_address_satellite(spark, small):
    parts, history = ("city", "country", "postcode", "street"), []
    payload = ["street", "postcode", "city", "country", "notes"]
    for batch, rows in sorted(batches_of(small, "crm.customer").items()):
        rows = [{**r, **{p: (r["address"] or {}).get(p) for p in parts}} for r in rows]
        sat_load(history, stage(rows, {"hk_customer": ("cust_no",)}), "hk_customer", "hd_address", payload, batch == 1,
                 diff=lambda r: hdiff(r, parts, case_sensitive=True))
    names = ["hk_customer", "hd_address", "last_updated", "dv_source", *payload]
    assert Counter(rows_of(raw.customer_address_sat_history(spark, small))) == Counter(tuple(r[c] for c in names) for r in history)


def test_order_lines_under_own_settings(spark, medium):
    lines = {hkey(r["order_id"], r["line_no"], r["product_code"]): (r["order_id"], r["line_no"], r["product_code"])
             for r in read(medium, "shop_order_line")}
    alive = {name: {r[hk] for r in live(medium, hub, esat, hk)} for name, hub, esat, hk in (
        ("order", "order_hub", "order_esat_history", "hk_order"), ("product", "product_hub", "product_esat_history", "hk_product"),
        ("line", "order_line_link", "order_line_link_esat_history", "hk_order_line"))}
    versions = latest(replay_rows(medium, "order_line_sat_history", mark=False)[0], lambda r: r["hk_order_line"],
                      lambda r: (r["last_updated"], Asc(r["hd_order_line"]), Asc(r["dv_source"])))
    expected = Counter()
    for key, r in versions.items():
        if key not in lines or key not in alive["line"]:
            continue
        order, line, product = lines[key]
        if hkey(order) in alive["order"] and hkey(product) in alive["product"]:
            own = hashlib.md5(f"{order}-{line}-{'^^' if product is None else product}".encode()).digest()
            expected[(own, hkey(order), nkey(order), ikey(order), order, hkey(product), nkey(product), ikey(product), product,
                      r["quantity"], r["unit_price"], r["discount_pct"], r["last_updated"], r["dv_source"])] += 1
    df = business.order_lines_under_own_settings(spark, medium)
    assert df.columns[-2:] == ["load_dts", "record_source"]
    assert Counter(rows_of(df)) == expected and any(r[8] is None for r in expected)


def test_unique_setting_stops_a_load(spark, small):
    config = replace(business.OWN_SETTINGS, high_water_mark=True)
    with pytest.raises(UniqueKeyViolation):
        loaded_vault(spark, small, ["customer_sat_history"], config=config)


def test_same_as_link(spark, small):
    alive = {r["cust_no"] for r in live(small, "customer_hub", "customer_esat_history", "hk_customer") if r["cust_no"] and r["hk_customer"] != ZERO}
    pairs = [(c, c.strip(" ").upper()) for c in alive if c != c.strip(" ").upper() and c.strip(" ").upper() in alive]
    expected = Counter((hashlib.md5(f"{d}-{m}".encode()).digest(), hkey(d), ikey(d), d, hkey(m), ikey(m), m) for d, m in pairs)
    assert Counter(rows_of(customers.customer_same_as(spark, small))) == expected


def test_forgotten_customers_leave_no_values_and_may_return(spark, small):
    held = open_vault(spark, small, ["customer_esat_history", "customer_sat_history", "phone_msat_history"])
    run(held, upto=5)
    before = {t: rows_of(stored(held, t, with_load=True)) for t in ("customer_sat_history", "phone_msat_history")}
    state = latest([r for r in replay_rows(small, "customer_esat_history")[0] if r["_load"] <= 5], lambda r: r["hk_customer"],
                   lambda r: (r["last_updated"], r["is_deleted"]))
    gone = {k for k, r in state.items() if r["is_deleted"]}
    keys = spark.createDataFrame([(bytearray(k),) for k in gone], "hk_customer binary")
    for name, old in before.items():
        target, columns = BY_NAME[name], stored(held, name, with_load=True).columns
        erased = {target.hashdiff, *target.payload}
        found = forget(held, target, keys)
        expected = Counter(tuple(None if r[0] in gone and c in erased else v for c, v in zip(columns, r, strict=True)) for r in old)
        assert Counter(rows_of(stored(held, name, with_load=True))) == expected
        hit = [r[0] for r in old if r[0] in gone]
        assert (found.rows, found.erased_rows, found.erased_keys, found.left_behind) == (len(old), len(hit), len(set(hit)), ())
        generation = held.store.generation(name)
        assert forget(held, target, keys) == found and held.store.generation(name) == generation
        assert [n for n in held.store._list(held.store.target_path(name)) if n.startswith("g0")] == [f"g{generation:06d}"]
    run(held)
    rows = [r.asDict() for r in stored(held, "customer_sat_history", with_load=True).collect()]
    known, back = {r[0] for r in before["customer_sat_history"]} & gone, set()
    for load in range(6, 9):
        mark = max(r["last_updated"] for r in rows if r["load_no"] < load)
        staged = stage(batches_of(small, "crm.customer")[load], {"hk_customer": ("cust_no",)})
        back |= {r["hk_customer"] for r in staged if r["last_updated"] > mark} & known
    assert back and back == known & {bytes(r["hk_customer"]) for r in rows if r["load_no"] > 5 and r["hd_customer"]}


def test_erased_counts(spark, small):
    got = {r.target: r for r in customers.forget_deleted(spark, small).collect()}
    gone = {k for k, rows in by_customer(small, "customer_esat_history").items()
            if max(rows, key=lambda r: (r["last_updated"], r["is_deleted"]))["is_deleted"]}
    for name, row in got.items():
        keys = [r["hk_customer"] for r in replay_rows(small, name)[0]]
        hit = [k for k in keys if k in gone]
        assert tuple(row) == (name, len(keys), len(hit), len(set(hit)))


def test_integrity_audit(spark, small):
    held = open_vault(spark, small, ["customer_hub", "account_hub", "account_customer_link", "account_sat_history",
                                     "account_customer_link_esat_history", "phone_msat_history"])
    early = tuple(t for t in held.targets if t.name in ("customer_hub", "account_customer_link"))
    run(replace(held, targets=early), upto=2)  # parents lag behind
    run(replace(held, targets=tuple(t for t in held.targets if t not in early)))
    rows = {t.name: [r.asDict() for r in stored(held, t.name).collect()] for t in held.targets}
    parents = {"hk_customer": "customer_hub", "hk_account": "account_hub", "hk_account_customer": "account_customer_link"}
    expected = set()
    for child, own in rows.items():
        for key, parent in parents.items():
            if child != parent and key in own[0]:
                known = {bytes(r[key]) for r in rows[parent]}
                lost = [bytes(r[key]) for r in own if bytes(r[key]) not in known]
                expected.add((child, key, parent, len(own), len(lost), len(set(lost))))
    assert set(rows_of(orphans(held))) == expected and any(r[4] for r in expected)


def test_metrics_add_up_and_stay(spark, small, tmp_path):
    held = open_vault(spark, small, ["customer_hub", "phone_msat_history"], root=str(tmp_path))
    record_loads(held, run(held, upto=5))
    rows = {(r.target, r.batch_no): r for r in record_loads(held, run(held)).collect()}
    delivered = {s: Counter({b: len(rs) for b, rs in batches_of(small, s).items()}) for s in ("crm.customer", "erp.account", "crm.phone")}
    for target, sources in (("customer_hub", ("crm.customer", "erp.account")), ("phone_msat_history", ("crm.phone",))):
        appended, stored_rows = Counter(r["_load"] for r in replay_rows(small, target)[0]), 0
        for batch in [b for b in range(1, 9) if target == "customer_hub" or b != 6]:
            row = rows.pop((target, batch))
            assert tuple(row)[2:5] == (sum(delivered[s][batch] for s in sources), stored_rows, appended[batch]) and row.load_seconds > 0
            stored_rows += appended[batch]
    assert not rows


def test_dated_copies_stay_and_are_replaced(spark, small, tmp_path):
    counts = {(r.view_name, r.batch_no): r for r in business.current_state_copies(spark, small, root=str(tmp_path)).collect()}
    assert len(counts) == 64
    store = VaultStore(spark, str(tmp_path))
    assert [store.read_current("order_esat_history", b) is not None for b in (6, 7, 8)] == [False, False, True]
    copies = VaultStore(spark, f"{tmp_path}/_copies")
    dates = [str(counts[("current_customer_attributes", b)].snapshot_date) for b in range(1, 9)]
    for _ in range(2):
        for batch in (1, 4, 8):
            got = read_copies(copies, "current_customer_attributes", [dates[batch - 1]]).drop("snapshot_date")
            assert Counter(rows_of(got)) == Counter(expected_attributes(small, batch))
        again = business.current_state_copies(spark, small, root=str(tmp_path)).collect()  # the last night once more
        assert {(r.view_name, r.batch_no): r for r in again} == {k: v for k, v in counts.items() if k[1] == 8}
    total = sum(counts[("current_order_status", b)].rows for b in range(1, 9))
    assert read_copies(copies, "current_order_status", dates).count() == total
