"""Multi-load scenarios for every loader and view, with small hand-built stages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.functions.keys import surrogate_key
from vaultline.operators.business import HubRef, business_hub, business_link, business_sat
from vaultline.operators.clock import timestamp_literal
from vaultline.operators.esat import esat
from vaultline.operators.hub import hub, link
from vaultline.operators.msat import msat
from vaultline.operators.sat import UniqueKeyViolation, sat
from vaultline.operators.staging import stage

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
N2, N3 = "2024-02-01 12:00:00", "2024-03-01 12:00:00"
END = dt.datetime(9999, 12, 31)
GHOST_TS = dt.datetime(1900, 1, 1)
KEYS = {"hk_customer": ["c_custkey"]}


def customers(spark, rows, source="crm"):
    df = spark.createDataFrame(rows, "c_custkey bigint, c_name string, ts timestamp_ntz")
    return stage(df, derived={"dv_source": f"!{source}", "last_updated": "ts"}, hashed=KEYS).drop("ts")


def hk(spark, key):
    df = spark.createDataFrame([(key,)], "k bigint")
    return bytes(df.select(surrogate_key(["k"], df.schema)).first()[0])


def names_by_key(spark, df):
    keys = {hk(spark, k): k for k in range(0, 10)}
    return sorted((keys[bytes(r.hk_customer)], r.c_name) for r in df.collect() if bytes(r.hk_customer) != bytes(16))


def test_stage_adds_keys_metadata_and_one_ghost(spark):
    staged = customers(spark, [(1, "Alice", T1), (None, "Nobody", T1)])
    rows = staged.collect()
    assert staged.columns == ["c_custkey", "c_name", "dv_source", "last_updated", "hk_customer"]
    assert len(rows) == 3
    ghost = [r for r in rows if r.dv_source == "System"]
    assert len(ghost) == 1 and ghost[0].last_updated == GHOST_TS and ghost[0].c_name is None
    nobody = [r for r in rows if r.c_name == "Nobody"][0]
    assert bytes(nobody.hk_customer) == bytes(16)


def test_stage_of_empty_source_is_the_ghost_alone(spark):
    staged = customers(spark, [])
    assert staged.count() == 1


def test_stage_derived_column_replaces_source_column(spark):
    df = spark.createDataFrame([(1, " sme ")], "id bigint, segment string")
    staged = stage(
        df,
        derived={"dv_source": "!x", "last_updated": F.lit("2024-01-01").cast("timestamp_ntz"),
                 "segment": F.upper(F.trim("segment"))},
        hashed={"hk_segment": ["segment"]},
    )
    assert staged.columns == ["id", "dv_source", "last_updated", "segment", "hk_segment"]
    row = staged.filter("id = 1").first()
    assert row.segment == "SME"


PAYLOAD = ["c_name"]


def sat_first(spark):
    s1 = customers(spark, [(1, "Alice", T1), (2, "Bob", T1), (3, None, T1), (4, "Dan", T1)])
    return sat(s1, "hk_customer", PAYLOAD, "hd_customer")


LOAD2 = [(1, " alice ", T2), (2, "Rob", T2), (3, "", T2), (4, "Don", T1), (5, "Eve", T2), (6, "Fay", T1)]


@pytest.mark.parametrize(
    "opts,expected",
    [
        ({}, [(2, "Rob"), (5, "Eve")]),
        ({"case_sensitive": True}, [(1, " alice "), (2, "Rob"), (5, "Eve")]),
        ({"high_water_mark_on": False}, [(2, "Rob"), (5, "Eve"), (6, "Fay")]),
    ],
)
def test_satellite_second_load(spark, opts, expected):
    stored = sat_first(spark)
    if opts.get("case_sensitive"):
        s1 = customers(spark, [(1, "Alice", T1), (2, "Bob", T1), (3, None, T1), (4, "Dan", T1)])
        stored = sat(s1, "hk_customer", PAYLOAD, "hd_customer", case_sensitive=True)
    delta = sat(customers(spark, LOAD2), "hk_customer", PAYLOAD, "hd_customer", existing=stored, **opts)
    assert names_by_key(spark, delta) == expected


def test_satellite_third_load_compares_latest_version_only(spark):
    stored = sat_first(spark)
    stored = stored.unionByName(sat(customers(spark, LOAD2), "hk_customer", PAYLOAD, "hd_customer", existing=stored))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    delta = sat(customers(spark, [(2, "Bob", T3)]), "hk_customer", PAYLOAD, "hd_customer", existing=stored)
    assert names_by_key(spark, delta) == [(2, "Bob")]


def test_empty_existing_satellite_is_a_first_load(spark):
    s1 = customers(spark, [(1, "Alice", T1)])
    first = sat(s1, "hk_customer", PAYLOAD, "hd_customer")
    empty = spark.createDataFrame([], first.schema)
    again = sat(s1, "hk_customer", PAYLOAD, "hd_customer", existing=empty)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_check_unique_raises_on_several_versions(spark):
    s = customers(spark, [(1, "B", T2), (1, "A", T3)])
    with pytest.raises(UniqueKeyViolation):
        sat(s, "hk_customer", PAYLOAD, "hd_customer", check_unique=True)


def test_new_all_null_payload_column_versions_every_key(spark):
    s1 = customers(spark, [(1, "Alice", T1)])
    stored = sat(s1, "hk_customer", PAYLOAD, "hd_customer")
    s2 = customers(spark, [(1, "Alice", T2)]).withColumn("tier", F.lit(None).cast("string"))
    with_col = sat(s2, "hk_customer", ["c_name", "tier"], "hd_customer", existing=stored)
    excluded = sat(s2, "hk_customer", ["c_name", "tier"], "hd_customer", existing=stored, exclude=["tier"])
    assert names_by_key(spark, with_col) == [(1, "Alice")]
    assert excluded.count() == 0


def esat_rows(df, spark):
    keys = {hk(spark, k): k for k in range(0, 10)}
    out = []
    for r in df.collect():
        k = keys.get(bytes(r.hk_customer), "ghost")
        out.append((k, r.last_updated, r.dv_source, r.start_date, r.end_date, r.is_deleted))
    return sorted(out, key=str)


def crm_erp(spark, crm, erp, ts):
    a = customers(spark, [(k, None, ts) for k in crm], "crm")
    b = customers(spark, [(k, None, ts) for k in erp], "erp")
    return [a, b]


def test_effectivity_two_sources_three_loads(spark):
    first = esat(crm_erp(spark, [1, 2, 3], [1, 4], T1), "hk_customer")
    got = [r for r in esat_rows(first, spark) if r[0] != "ghost"]
    assert got == sorted([(1, T1, "crm", T1, END, False), (2, T1, "crm", T1, END, False),
                          (3, T1, "crm", T1, END, False), (4, T1, "erp", T1, END, False)], key=str)
    stored = spark.createDataFrame(first.collect(), first.schema)
    second = esat(crm_erp(spark, [1, 5], [4], T2), "hk_customer", stored, timestamp_literal(N2))
    n2 = dt.datetime(2024, 2, 1, 12)
    assert esat_rows(second, spark) == sorted([(2, n2, "crm", T1, n2, True), (3, n2, "crm", T1, n2, True),
                                              (5, T2, "crm", T2, END, False)], key=str)
    stored = spark.createDataFrame(stored.collect() + second.collect(), first.schema)
    stages = [customers(spark, [(1, None, T3), (2, None, T3), (5, None, T3), (3, None, T1)], "crm"),
              customers(spark, [], "erp")]
    third = esat(stages, "hk_customer", stored, timestamp_literal(N3))
    n3 = dt.datetime(2024, 3, 1, 12)
    assert esat_rows(third, spark) == sorted([(2, T3, "crm", T3, END, False), (3, n3, "crm", T1, END, False),
                                             (4, n3, "erp", T1, n3, True)], key=str)


def test_effectivity_with_composite_and_null_keys(spark):
    df = spark.createDataFrame([("a", None, T1), (None, None, T1), ("b", "x", T1)], "k1 string, k2 string, ts timestamp_ntz")
    s1 = df.withColumn("dv_source", F.lit("s")).withColumnRenamed("ts", "last_updated")
    first = esat(s1, ["k1", "k2"])
    assert first.count() == 3
    s2 = s1.filter(F.col("k1") == "b")
    second = esat(s2, ["k1", "k2"], first, timestamp_literal(N2))
    assert sorted((str(r.k1), r.is_deleted) for r in second.collect()) == [("None", True), ("a", True)]


def phones(spark, rows):
    df = spark.createDataFrame(rows, "c_custkey bigint, phone_type string, phone string, ts timestamp_ntz")
    return stage(df, derived={"dv_source": "!crm", "last_updated": "ts"}, hashed=KEYS).drop("ts")


def msat_rows(df, spark):
    keys = {hk(spark, k): k for k in range(0, 10)}
    return sorted(
        ((keys.get(bytes(r.hk_customer), "ghost"), r.phone_type, r.phone, r.last_updated, r.is_deleted)
         for r in df.collect()), key=str,
    )


def test_multi_active_deletes_and_returns(spark):
    load1 = phones(spark, [(1, "home", "111", T1), (1, "work", "222", T1), (2, "home", "333", T1), (2, "work", "444", T1)])
    stored = msat(load1, "hk_customer", ["phone_type"], ["phone"], "hd_phone")
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    load2 = phones(spark, [(1, "home", "119", T2), (2, "home", "333", T2)])
    d2 = msat(load2, "hk_customer", ["phone_type"], ["phone"], "hd_phone", stored, timestamp_literal(N2))
    n2 = dt.datetime(2024, 2, 1, 12)
    assert [r for r in msat_rows(d2, spark)] == sorted(
        [(1, "home", "119", T2, False), (1, "work", "222", n2, True), (2, "work", "444", n2, True)], key=str)
    stored = spark.createDataFrame(stored.collect() + d2.collect(), stored.schema)
    load3 = phones(spark, [(1, "home", "119", T3), (1, "work", "222", T3), (2, "home", "333", T3), (2, "work", "444", T1)])
    d3 = msat(load3, "hk_customer", ["phone_type"], ["phone"], "hd_phone", stored, timestamp_literal(N3))
    assert msat_rows(d3, spark) == [(1, "work", "222", T3, False)]


def test_null_member_key_loaded_twice_appends_nothing(spark):
    s = phones(spark, [(1, None, "111", T1)])
    stored = msat(s, "hk_customer", ["phone_type"], ["phone"], "hd_phone")
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    again = msat(phones(spark, [(1, None, "111", T2)]), "hk_customer", ["phone_type"], ["phone"], "hd_phone",
                 stored, timestamp_literal(N2))
    assert again.count() == 0


def test_business_views_after_two_loads(spark):
    s1 = customers(spark, [(k, f"n{k}", T1) for k in (1, 2, 3, 4)])
    s2 = customers(spark, [(1, "n1", T2), (4, "n4", T2), (5, "n5", T2), (6, "n6", T1)])
    h = hub(s1, "hk_customer", ["c_custkey"])
    h = spark.createDataFrame(h.collect(), h.schema)
    h = h.unionByName(hub(s2, "hk_customer", ["c_custkey"], h))
    e1 = esat(s1, "hk_customer")
    e1 = spark.createDataFrame(e1.collect(), e1.schema)
    e2 = esat(customers(spark, [(1, None, T2), (4, None, T2), (5, None, T2)]), "hk_customer", e1, timestamp_literal(N2))
    e = e1.unionByName(e2)
    live = business_hub(h, e, "hk_customer")
    got = sorted(r.c_custkey for r in live.collect() if r.c_custkey is not None)
    assert got == [1, 4, 5]
    assert live.filter(F.col("c_custkey").isNull()).count() == 1
    sats = sat(s1, "hk_customer", PAYLOAD, "hd_customer")
    attrs = business_sat(live, sats, "hk_customer")
    assert sorted(r.c_custkey for r in attrs.collect()) == [1, 4]
    assert attrs.columns == ["hk_customer", "c_custkey", "c_name", "last_updated", "dv_source"]


def test_business_link_keeps_ghost_customer_and_drops_dead_hubs(spark):
    orders = spark.createDataFrame([(10, 1), (11, 2), (13, None)], "o bigint, c bigint")
    staged = stage(
        orders,
        derived={"dv_source": "!shop", "last_updated": F.lit("2024-01-01").cast("timestamp_ntz")},
        hashed={"hk_oc": ["o", "c"], "hk_order": ["o"], "hk_customer": ["c"]},
    )
    lnk = link(staged, "hk_oc", ["hk_order", "hk_customer"])
    lnk_esat = esat(staged, "hk_oc")
    oh = hub(staged, "hk_order", ["o"])
    ch = hub(staged, "hk_customer", ["c"])
    o_live = business_hub(oh, esat(staged, "hk_order"), "hk_order")
    c_esat = esat(staged, "hk_customer")
    c_esat = spark.createDataFrame(c_esat.collect(), c_esat.schema)
    only_1 = stage(spark.createDataFrame([(1,)], "c bigint"),
                   derived={"dv_source": "!shop", "last_updated": F.lit("2024-02-01").cast("timestamp_ntz")},
                   hashed={"hk_customer": ["c"]})
    c_esat = c_esat.unionByName(esat(only_1, "hk_customer", c_esat, timestamp_literal(N2)))
    c_live = business_hub(ch, c_esat, "hk_customer")
    out = business_link(lnk, lnk_esat, "hk_oc", [HubRef(o_live, "hk_order"), HubRef(c_live, "hk_customer")])
    assert out.columns == ["hk_oc", "hk_order", "o", "hk_customer", "c", "last_updated", "dv_source"]
    assert sorted((r.o, r.c) for r in out.collect()) == [(10, 1), (13, None)]


def test_business_link_with_one_hub_in_two_roles(spark):
    derived = {"dv_source": "!shop", "last_updated": F.lit("2024-01-01").cast("timestamp_ntz")}
    orders = stage(spark.createDataFrame([(10, 1, 2), (11, 2, 2)], "o bigint, payer bigint, receiver bigint"), derived=derived,
                   hashed={"hk_deal": ["o", "payer", "receiver"], "hk_payer": ["payer"], "hk_receiver": ["receiver"]})
    people = stage(spark.createDataFrame([(1,), (2,)], "c bigint"), derived=derived, hashed={"hk_customer": ["c"]})
    live = business_hub(hub(people, "hk_customer", ["c"]), esat(people, "hk_customer"), "hk_customer")
    out = business_link(link(orders, "hk_deal", ["hk_payer", "hk_receiver"]), esat(orders, "hk_deal"), "hk_deal",
                        [HubRef(live, "hk_customer", "hk_payer", "payer_"), HubRef(live, "hk_customer", "hk_receiver", "receiver_")])
    assert out.columns == ["hk_deal", "hk_payer", "payer_c", "hk_receiver", "receiver_c", "last_updated", "dv_source"]
    assert sorted((r.payer_c, r.receiver_c) for r in out.collect()) == [(1, 2), (2, 2)]
