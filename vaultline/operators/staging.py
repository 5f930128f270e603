"""Staging: prepare a source extract for loading.

``stage`` turns a source DataFrame into a stage in three projections and one
union, with no shuffle:

1. derived columns are computed from the source (a ``!text`` constant, a
   column name or SQL expression, or any ``Column``); a derived column
   replaces a source column of the same name;
2. hash keys are computed from source and derived columns;
3. the kept source columns, the derived columns and the keys are selected in
   that order, and exactly one ghost record is appended.

Rows are neither filtered nor deduplicated: a stage is the extract as
delivered, so dirty keys and repeated rows reach the loaders, which decide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.config import DEFAULT, VaultConfig
from vaultline.functions.keys import surrogate_key

DerivedSpec = Union[str, Column, Sequence[Union[str, Column]]]


def _derived_column(spec: DerivedSpec) -> Column:
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, str):
        if spec.startswith("!"):
            return F.lit(spec[1:])
        return F.expr(spec)
    return F.concat(*[_derived_column(s) for s in spec])


def ghost_value(name: str, dtype: T.DataType, config: VaultConfig = DEFAULT) -> Column:
    """The ghost record's value for one column, chosen by the column's name."""
    lowered = name.lower()
    if lowered.startswith(("hk_", "hd_")):
        if isinstance(dtype, T.BinaryType):
            return F.lit(bytearray(config.ghost_hk)).alias(name)
        if isinstance(dtype, T.StringType):
            return F.lit(config.ghost_hk_hex).alias(name)
    if lowered == config.ldts.lower():
        return F.lit(config.ghost_ts).cast(dtype).alias(name)
    if lowered == config.source.lower():
        return F.lit(config.ghost_source).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def ghost_record(df: DataFrame, config: VaultConfig = DEFAULT) -> DataFrame:
    """A one-row DataFrame with ``df``'s schema holding the ghost record."""
    return df.sparkSession.range(1).select(
        *[ghost_value(f.name, f.dataType, config) for f in df.schema.fields]
    )


def with_ghost(df: DataFrame, config: VaultConfig = DEFAULT) -> DataFrame:
    """Append the ghost record to ``df``."""
    return df.unionByName(ghost_record(df, config))


def stage(
    source: DataFrame,
    derived: Mapping[str, DerivedSpec] | None = None,
    hashed: Mapping[str, object] | None = None,
    include_source_columns: bool = True,
    config: VaultConfig = DEFAULT,
    ghost: bool = True,
) -> DataFrame:
    """Stage ``source``: derive columns, add hash keys, select, add the ghost record.

    ``hashed`` maps each key name to its fields: a list of column names, a
    comma-separated string or ``{"exclude": [...]}`` for all other source
    columns. Keys are computed after derivation, so they may use derived
    columns. Column names are matched ignoring case.
    """
    derived = dict(derived or {})
    hashed = dict(hashed or {})
    derived_lower = {name.lower() for name in derived}
    hashed_lower = {name.lower() for name in hashed}

    kept = [
        c for c in source.columns if c.lower() not in derived_lower and c.lower() not in hashed_lower
    ]
    with_derived = source.select(
        *[F.col(c) for c in kept],
        *[_derived_column(spec).alias(name) for name, spec in derived.items()
          if name.lower() not in hashed_lower],
    )
    derived_names = [n for n in derived if n.lower() not in hashed_lower]

    keys = {}
    schema = with_derived.schema
    for name, fields in hashed.items():
        if isinstance(fields, Mapping):
            excluded = {c.lower() for c in fields.get("exclude", [])}
            fields = [c for c in source.columns if c.lower() not in excluded]
        keys[name] = surrogate_key(fields, schema, config)
    staged = with_derived.withColumns(keys) if keys else with_derived

    ordered = (kept if include_source_columns else []) + derived_names + list(keys)
    staged = staged.select(*ordered)
    return with_ghost(staged, config) if ghost else staged
