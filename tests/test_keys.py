"""Hash keys and hashdiffs against digests computed with hashlib."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vaultline.functions.keys import (
    hash_columns,
    hashdiff,
    integer_key,
    natural_key,
    sort_payload_names,
    surrogate_key,
)

ZERO_TEXT = "0" * 32

KEY_CASES = [
    (("1",), "1"),
    (("1", "2"), "1-2"),
    (("1", None), "1-"),
    ((None, "2"), "-2"),
    (("a",), "a"),
    (("A",), "A"),
    (("a-b", "c"), "a-b-c"),
    (("a", "b-c"), "a-b-c"),
    ((None,), None),
    (("",), None),
    ((None, ""), None),
]


def md5(text: str) -> bytes:
    return hashlib.md5(text.encode("utf-8")).digest()


@pytest.mark.parametrize("fields,joined", KEY_CASES)
def test_business_keys(spark, fields, joined):
    names = [f"f{i}" for i in range(len(fields))]
    df = spark.createDataFrame([fields], ", ".join(f"{n} string" for n in names))
    row = df.select(
        natural_key(names).alias("nk"),
        surrogate_key(names).alias("hk"),
        integer_key(names).alias("sk"),
    ).first()
    expected_nk = ZERO_TEXT if joined is None else joined
    assert row.nk == expected_nk
    assert bytes(row.hk) == (bytes(16) if joined is None else md5(joined))
    assert int(row.sk) == int.from_bytes(md5(expected_nk)[8:], "big")


def test_null_marker_of_older_keys(spark):
    df = spark.createDataFrame([("1", None), ("1", ""), (None, None), (None, "")], "a string, b string")
    keys = [bytes(r.k) for r in df.select(surrogate_key(["a", "b"], null_token="^^").alias("k")).collect()]
    assert keys == [md5("1-^^"), md5("1-"), bytes(16), bytes(16)]


def test_published_integer_key_examples(spark):
    df = spark.createDataFrame([("1",), (None,)], "k string")
    got = [int(r.sk) for r in df.select(integer_key(["k"]).alias("sk")).collect()]
    assert got == [994258241967195291, 15403143772271818959]


def test_integer_fields_hash_as_digits(spark):
    df = spark.createDataFrame([(1, 2)], "a bigint, b int")
    row = df.select(surrogate_key(["a", "b"], df.schema).alias("hk")).first()
    assert bytes(row.hk).hex() == "98c6f2c2287f4c73cea3d40ae7ec3ff2"


def test_hash_columns_adds_keys_in_one_projection(spark):
    df = spark.createDataFrame([(1, "x")], "a bigint, b string")
    out = hash_columns(df, {"hk_a": ["a"], "hk_ab": "a,b", "hk_rest": {"exclude": ["a"]}})
    row = out.first()
    assert out.columns == ["a", "b", "hk_a", "hk_ab", "hk_rest"]
    assert bytes(row.hk_ab) == md5("1-x")
    assert bytes(row.hk_rest) == md5("x")


HASHDIFF_CASES = [
    ((" alice ", "Berlin"), {}, "ec44d9de59e4defae7dea66d7c9cbb96"),
    ((None, "Alice"), {}, "7ee2e1c176acdb37e9d79e70c30c278d"),
    (("  ", "Alice"), {}, "7ee2e1c176acdb37e9d79e70c30c278d"),
    ((None, "alice"), {"case_sensitive": True}, "782540a1170792c645c03c93fbdc0bec"),
    ((None, None), {}, "8dcffd779e848ff7273b6caeb4698d1e"),
    (("Alice", "Berlin"), {"exclude": ["NAME"]}, "6c9bd029abc9676d1dde7e47514a3dc0"),
]


@pytest.mark.parametrize("values,opts,hex_digest", HASHDIFF_CASES)
def test_hashdiff_vectors(spark, values, opts, hex_digest):
    df = spark.createDataFrame([values], "name string, city string")
    row = df.select(hashdiff(["name", "city"], df.schema, **opts).alias("hd")).first()
    assert bytes(row.hd).hex() == hex_digest


def test_hashdiff_text_forms(spark):
    df = spark.createDataFrame([("500.00", "2020-01-02")], "c string, d string").select(
        F.col("c").cast("decimal(12,2)").alias("c"), F.col("d").cast("date").alias("d")
    )
    row = df.select(hashdiff(["c", "d"], df.schema).alias("hd")).first()
    assert bytes(row.hd) == md5("500.00||2020-01-02")


def test_unicode_upper_and_space_only_trim(spark):
    # made-up names for the test: sharp s and a trailing non-breaking space
    df = spark.createDataFrame([("straße", "x ")], "a string, b string")
    row = df.select(hashdiff(["a", "b"], df.schema).alias("hd")).first()
    assert bytes(row.hd) == md5("STRASSE||X ")


def test_single_column_form_has_no_token(spark):
    df = spark.createDataFrame([(" retail",), ("   ",), (None,)], "segment string")
    got = [r.hd for r in df.select(hashdiff("segment", df.schema).alias("hd")).collect()]
    assert bytes(got[0]) == md5("RETAIL")
    assert got[1] is None and got[2] is None


def test_custom_tokens_and_constants(spark):
    df = spark.createDataFrame([(None, "sme")], "email string, segment string")
    items = ["email", "segment", ("schema_tag", F.lit("v2"))]
    hd = hashdiff(items, df.schema, concat_string=";", null_placeholder_string="<null>")
    assert bytes(df.select(hd.alias("hd")).first().hd) == md5("<null>;V2;SME")


def test_nested_values_as_compact_json(spark):
    df = spark.createDataFrame(
        [(("Main St 1", None, "Berlin", "DE"), ["b", "a"]), (None, [])],
        "address struct<street:string,postcode:string,city:string,country:string>, tags array<string>",
    )
    rows = df.select(hashdiff(["address", "tags"], df.schema).alias("hd")).collect()
    first = '{"STREET":"MAIN ST 1","CITY":"BERLIN","COUNTRY":"DE"}||["B","A"]'
    assert bytes(rows[0].hd) == md5(first)
    assert bytes(rows[1].hd) == md5("^^||[]")


def test_name_order_ignores_case():
    assert sort_payload_names(["AB", "A_B", "c", "B"]) == ["A_B", "AB", "B", "c"]


def test_excluding_everything_is_an_error():
    with pytest.raises(ValueError):
        hashdiff(["a"], exclude=["A"])
