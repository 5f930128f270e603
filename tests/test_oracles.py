"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from rowsets import rows_of

from vaultline.jobs import keys, raw, staging
from vaultline.jobs.oracles import ORACLES

JOBS = {
    "surrogate_key_customer": keys.customer_hash_keys,
    "integer_key_customer": keys.customer_integer_keys,
    "composite_key_order_line": keys.order_line_hash_keys,
    "natural_key_order_line": keys.order_line_natural_keys,
    "hash_columns_order_line": keys.order_line_keys_in_one_pass,
    "hashdiff_customer": keys.customer_fingerprints,
    "hashdiff_customer_case_sensitive": keys.customer_fingerprints_case_sensitive,
    "hashdiff_customer_exclude": keys.customer_fingerprints_without_notes,
    "hashdiff_custom_tokens": keys.contact_fingerprints,
    "hashdiff_single_column": keys.segment_fingerprints,
    "stage_key_audit": staging.customer_key_audit,
    "extract_intake_validation": staging.intake_validation,
    "customer_hub": raw.customer_hub,
    "order_hub": raw.order_hub,
    "product_hub": raw.product_hub,
    "account_hub": raw.account_hub,
    "order_customer_link": raw.order_customer_link,
    "order_line_link": raw.order_line_link,
    "account_customer_link": raw.account_customer_link,
    "stage_drop_source_columns": staging.stage_orders_keys_only,
    "stage_order_lines": staging.stage_shop_order_lines,
    "tpch_lineitem_stage_keys": staging.stage_lineitem_keys,
}


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for p in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    out = []
    for row in con.execute(sql).fetchall():
        out.append(tuple(v if not isinstance(v, Decimal) or v.as_tuple().exponent < 0 else Decimal(int(v))
                         for v in row))
    return out


def test_every_oracle_has_a_job():
    assert set(ORACLES) <= set(JOBS)


def test_oracles_on_odd_rows(spark, data_root):
    source_dir = str(data_root / "odd")
    for name in ["surrogate_key_customer", "hashdiff_customer", "stage_key_audit", "customer_hub"]:
        got = Counter(rows_of(JOBS[name](spark, source_dir)))
        assert got == Counter(duck_rows(source_dir, ORACLES[name])), name
