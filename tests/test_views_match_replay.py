"""Business views and history reports against the plain-Python replay."""

from collections import Counter

import pytest
from brute_force import ZERO, ikey, log, nkey, replay_rows
from rowsets import rows_of

from vaultline.jobs import business, raw


def latest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        o = order(r)
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def esat_order(r):
    return (r["last_updated"], bool(r["is_deleted"]))


class Asc:
    """Wraps a value so that a larger tuple means a smaller value (ascending tie-break)."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, o):
        return self.v > o.v

    def __gt__(self, o):
        return self.v < o.v

    def __eq__(self, o):
        return self.v == o.v


def live(source_dir, hub_name, esat_name, hk, upto=8):
    esat = [r for r in replay_rows(source_dir, esat_name)[0] if r["_load"] <= upto]
    state = latest(esat, lambda r: r[hk], esat_order)
    hub = replay_rows(source_dir, hub_name)[0]
    return [h for h in hub if h[hk] in state and not state[h[hk]]["is_deleted"]]


def sat_latest(source_dir, name, hk, hd, upto=8):
    rows = [r for r in replay_rows(source_dir, name)[0] if r["_load"] <= upto]
    return latest(rows, lambda r: r[hk], lambda r: (r["last_updated"], Asc(r[hd]), Asc(r["dv_source"])))


CUSTOMER_PAYLOAD = ["full_name", "email", "segment", "credit_limit", "birth_date"]


def expected_attributes(source_dir, upto=8):
    people = live(source_dir, "customer_hub", "customer_esat_history", "hk_customer", upto)
    sats = sat_latest(source_dir, "customer_sat_history", "hk_customer", "hd_customer", upto)
    out = []
    for h in people:
        k = h["hk_customer"]
        if k == ZERO or k not in sats:
            continue
        s = sats[k]
        out.append((k, h["cust_no"], *[s[c] for c in CUSTOMER_PAYLOAD], s["last_updated"], s["dv_source"]))
    return out


def test_current_customers(spark, small):
    rows = live(small, "customer_hub", "customer_esat_history", "hk_customer")
    expected = Counter((r["hk_customer"], r["cust_no"], r["last_updated"], r["dv_source"]) for r in rows)
    assert Counter(rows_of(business.current_customers(spark, small))) == expected


def test_current_customers_with_keys(spark, small):
    rows = live(small, "customer_hub", "customer_esat_history", "hk_customer")
    expected = Counter(
        (r["hk_customer"], nkey(r["cust_no"]), ikey(r["cust_no"]), r["cust_no"], r["last_updated"], r["dv_source"])
        for r in rows
    )
    got = Counter(tuple(int(v) if i == 2 else v for i, v in enumerate(r))
                  for r in rows_of(business.current_customers_with_keys(spark, small)))
    assert got == expected


def test_current_customer_attributes(spark, small):
    got = Counter(rows_of(business.current_customer_attributes(spark, small)))
    assert got == Counter(expected_attributes(small))


def test_customers_per_segment_now(spark, small):
    counts = Counter()
    for r in expected_attributes(small):
        seg = r[4]
        seg = seg.strip(" ").upper() if seg is not None else None
        counts[seg or None] += 1
    got = {r.segment: r.customers for r in business.customers_per_segment_now(spark, small).collect()}
    assert got == dict(counts)
    assert sum(got.values()) == len(expected_attributes(small))


def test_current_customer_phones(spark, small):
    people = {h["hk_customer"]: h for h in live(small, "customer_hub", "customer_esat_history", "hk_customer")}
    rows = replay_rows(small, "phone_msat_history")[0]
    members = latest(
        rows, lambda r: (r["hk_customer"], r["phone_type"]),
        lambda r: (r["last_updated"], bool(r["is_deleted"]), Asc(r["hd_phone"]), Asc(r["dv_source"])),
    )
    expected = Counter(
        (m["hk_customer"], people[m["hk_customer"]]["cust_no"], m["phone_type"], m["phone"], m["last_updated"],
         m["dv_source"])
        for m in members.values()
        if not m["is_deleted"] and m["hk_customer"] in people and m["hk_customer"] != ZERO
    )
    assert Counter(rows_of(business.current_customer_phones(spark, small))) == expected


def test_current_order_customers(spark, small):
    orders = {h["hk_order"]: h for h in live(small, "order_hub", "order_esat_history", "hk_order")}
    people = {h["hk_customer"]: h for h in live(small, "customer_hub", "customer_esat_history", "hk_customer")}
    links = live(small, "order_customer_link", "order_customer_link_esat_history", "hk_order_customer")
    expected = Counter(
        (lk["hk_order_customer"], lk["hk_order"], orders[lk["hk_order"]]["order_id"], lk["hk_customer"],
         people[lk["hk_customer"]]["cust_no"], lk["last_updated"], lk["dv_source"])
        for lk in links
        if lk["hk_order_customer"] != ZERO and lk["hk_order"] in orders and lk["hk_customer"] in people
    )
    assert Counter(rows_of(business.current_order_customers(spark, small))) == expected


def test_current_order_status(spark, small):
    orders = live(small, "order_hub", "order_esat_history", "hk_order")
    sats = sat_latest(small, "order_status_sat_history", "hk_order", "hd_order")
    expected = Counter(
        (o["hk_order"], o["order_id"], sats[o["hk_order"]]["status"], sats[o["hk_order"]]["total_amount"],
         sats[o["hk_order"]]["currency"], sats[o["hk_order"]]["last_updated"], sats[o["hk_order"]]["dv_source"])
        for o in orders if o["hk_order"] != ZERO and o["hk_order"] in sats
    )
    assert Counter(rows_of(business.current_order_status(spark, small))) == expected


def test_live_customers_per_batch(spark, small):
    expected = {}
    for b in range(1, 9):
        esat = [r for r in replay_rows(small, "customer_esat_history")[0] if r["_load"] <= b]
        state = latest(esat, lambda r: r["hk_customer"], esat_order)
        expected[b] = sum(1 for k, r in state.items() if not r["is_deleted"] and k != ZERO)
    got = {r.batch_no: r.live_customers for r in business.live_customers_per_batch(spark, small).collect()}
    assert got == expected


def test_customer_attributes_after_each_load(spark, small):
    expected = Counter()
    for b in range(1, 9):
        for row in expected_attributes(small, upto=b):
            expected[(b, *row)] += 1
    got = Counter(rows_of(business.customer_attributes_after_each_load(spark, small)))
    assert got == expected
    last = Counter(r[1:] for r in got.elements() if r[0] == 8)
    assert last == Counter(rows_of(business.current_customer_attributes(spark, small)))


def test_late_rows_dropped(spark, small):
    rows = replay_rows(small, "customer_sat_history")[0]
    from brute_force import read

    crm = read(small, "crm_customer")
    expected = Counter()
    for b in range(2, 9):
        mark = max(r["last_updated"] for r in rows if r["_load"] < b)
        for r in crm:
            if r["batch_no"] == b and r["load_ts"] <= mark:
                expected[(b, r["cust_no"], r["load_ts"])] += 1
    assert Counter(rows_of(raw.customer_sat_late_rows_dropped(spark, small))) == expected


def test_versions_per_batch(spark, small):
    rows = replay_rows(small, "customer_sat_history")[0]
    first = {}
    for r in rows:
        first[r["hk_customer"]] = min(first.get(r["hk_customer"], 99), r["_load"])
    versions, new = Counter(), Counter()
    for r in rows:
        versions[(r["_load"], r["dv_source"])] += 1
        new[(r["_load"], r["dv_source"])] += first[r["hk_customer"]] == r["_load"]
    expected = Counter((b, s, versions[(b, s)], new[(b, s)]) for b, s in versions)
    assert Counter(rows_of(raw.customer_sat_versions_per_batch(spark, small))) == expected


def test_deletes_returns_and_tombstones(spark, small):
    rows = replay_rows(small, "customer_esat_history")[0]
    cols = ["hk_customer", "last_updated", "dv_source", "start_date", "end_date"]
    deletes = Counter(tuple(r[c] for c in cols) for r in rows if r["is_deleted"])
    assert Counter(rows_of(raw.customer_esat_deletes(spark, small))) == deletes
    returns = Counter()
    for r in rows:
        if not r["is_deleted"] and any(
            o["hk_customer"] == r["hk_customer"] and o["is_deleted"] and o["_load"] < r["_load"] for o in rows
        ):
            returns[tuple(r[c] for c in cols)] += 1
    assert Counter(rows_of(raw.customer_esat_reappear(spark, small))) == returns
    phones = replay_rows(small, "phone_msat_history")[0]
    lg = log(small)
    clock = {lg[(b, "crm.phone")]["loaded_at"]: b for b in range(1, 9)}
    tomb = Counter(
        (clock[r["last_updated"]], r["hk_customer"], r["phone_type"], r["hd_phone"], r["last_updated"],
         r["dv_source"], r["phone"])
        for r in phones if r["is_deleted"]
    )
    assert Counter(rows_of(raw.phone_msat_tombstones(spark, small))) == tomb


@pytest.mark.parametrize("name", ["customer_sat_first_load", "phone_msat_first_load", "customer_esat_first_load"])
def test_first_loads(spark, small, name):
    target = {"customer_sat_first_load": "customer_sat_history", "phone_msat_first_load": "phone_msat_history",
              "customer_esat_first_load": "customer_esat_history"}[name]
    rows, cols = replay_rows(small, target)
    expected = Counter(tuple(r[c] for c in cols) for r in rows if r["_load"] == 1)
    assert Counter(rows_of(getattr(raw, name)(spark, small))) == expected


def test_new_column_satellite(spark, small):
    from brute_force import batches_of, sat_load, stage

    per_batch = batches_of(small, "crm.customer")
    history, loads = [], {}
    for b in range(1, 9):
        payload = CUSTOMER_PAYLOAD + (["loyalty_tier"] if b >= 5 else [])
        added = sat_load(history, stage(per_batch.get(b, []), {"hk_customer": ("cust_no",)}),
                         "hk_customer", "hd_customer", payload, b == 1)
        for r in added:
            loads[id(r)] = b
    cols = ["hk_customer", "hd_customer", "last_updated", "dv_source", *CUSTOMER_PAYLOAD, "loyalty_tier"]
    expected = Counter(tuple(r.get(c) for c in cols) for r in history)
    got = raw.customer_sat_new_column(spark, small)
    assert got.columns == cols
    assert Counter(rows_of(got)) == expected


def test_wall_clock_effectivity_within_run_times(spark, small):
    import datetime as dt

    start = dt.datetime.now()
    got = rows_of(raw.customer_esat_wall_clock(spark, small))
    end = dt.datetime.now()
    # Substitute clocks later than every delivered timestamp, increasing per load.
    fake = {b: end + dt.timedelta(days=b) for b in range(1, 9)}
    rows, _ = replay_rows(small, "customer_esat_history", clocks=fake)
    fake_values = set(fake.values())

    def shape(row, is_clock):
        hk, ldts, src, start_date, end_date, deleted = row
        return (hk, None if is_clock(ldts) else ldts, src,
                None if is_clock(start_date) else start_date, None if is_clock(end_date) else end_date, deleted)

    def in_run(v):
        return start <= v <= end

    cols = ["hk_customer", "last_updated", "dv_source", "start_date", "end_date", "is_deleted"]
    expected = Counter(shape(tuple(r[c] for c in cols), lambda v: v in fake_values) for r in rows)
    assert Counter(shape(r, in_run) for r in got) == expected
    for r in got:
        if r[5]:
            assert in_run(r[1]) and r[4] == r[1]


def test_streaming_restart_adds_nothing(spark, small):
    from vaultline.plans.model import BY_NAME
    from vaultline.sources.extracts import ExtractDir
    from vaultline.sources.scratch import new_workspace
    from vaultline.sources.store import VaultStore
    from vaultline.streaming.loaders import extract_stream, keep_keys_current, run_to_end

    root = new_workspace(spark, "stream-restart")
    ex, store = ExtractDir(spark, small), VaultStore(spark, f"{root}/vault")
    target = BY_NAME["customer_hub"]
    for _ in range(2):
        streams = [extract_stream(ex, "crm.customer"), extract_stream(ex, "erp.account")]
        run_to_end(keep_keys_current(store, target, streams, f"{root}/checkpoint"))
    hub = rows_of(store.read(target.name))
    assert len(hub) == len({r[0] for r in hub})
    expected = {r["hk_customer"] for r in replay_rows(small, "customer_hub")[0]}
    assert {r[0] for r in hub} == expected


def test_current_order_lines_and_account_owners(spark, small):
    orders = {h["hk_order"]: h for h in live(small, "order_hub", "order_esat_history", "hk_order")}
    products = {h["hk_product"]: h for h in live(small, "product_hub", "product_esat_history", "hk_product")}
    lines = live(small, "order_line_link", "order_line_link_esat_history", "hk_order_line")
    expected = Counter(
        (lk["hk_order_line"], lk["hk_order"], orders[lk["hk_order"]]["order_id"], lk["hk_product"],
         products[lk["hk_product"]]["product_code"], lk["last_updated"], lk["dv_source"])
        for lk in lines
        if lk["hk_order_line"] != ZERO and lk["hk_order"] in orders and lk["hk_product"] in products
    )
    assert Counter(rows_of(business.current_order_lines(spark, small))) == expected
    accounts = {h["hk_account"]: h for h in live(small, "account_hub", "account_esat_history", "hk_account")}
    people = {h["hk_customer"]: h for h in live(small, "customer_hub", "customer_esat_history", "hk_customer")}
    owners = live(small, "account_customer_link", "account_customer_link_esat_history", "hk_account_customer")
    expected = Counter(
        (lk["hk_account_customer"], lk["hk_account"], accounts[lk["hk_account"]]["account_no"], lk["hk_customer"],
         people[lk["hk_customer"]]["cust_no"], lk["last_updated"], lk["dv_source"])
        for lk in owners
        if lk["hk_account_customer"] != ZERO and lk["hk_account"] in accounts and lk["hk_customer"] in people
    )
    assert Counter(rows_of(business.current_account_owners(spark, small))) == expected
