"""Hash keys and change fingerprints as native Spark column expressions.

Every function here returns a ``Column`` built from Spark's own functions
(``md5``, ``unhex``, ``concat_ws``, ``conv``...), so key computation runs
inside whole-stage code generation and scales with the data: no Python UDF
is involved.

Business keys
    ``joined`` is the text of each field (NULL as ``''``) in the given order,
    joined by ``-`` without trimming or case folding. When every field is NULL
    or empty, ``joined`` is exactly n-1 separators; that case maps to the
    ghost key. Separators are not escaped, so ``('a-b', 'c')`` and
    ``('a', 'b-c')`` give the same key.

Hashdiffs
    Payload columns are ordered by name ignoring case, each value is rendered
    as text, stripped of spaces at both ends, upper-cased unless case matters,
    and a blank value becomes the NULL token. The tokens are joined by
    ``||`` and hashed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.config import DEFAULT, VaultConfig
from vaultline.functions.text import to_text

FieldSpec = Union[str, Column]
PayloadItem = Union[str, tuple[str, Column]]


def _field_types(schema: T.StructType | None) -> dict[str, T.DataType]:
    if schema is None:
        return {}
    return {f.name.lower(): f.dataType for f in schema.fields}


def _as_list(fields: FieldSpec | Sequence[FieldSpec]) -> list[FieldSpec]:
    if isinstance(fields, (str, Column)):
        if isinstance(fields, str) and "," in fields:
            return [f.strip() for f in fields.split(",") if f.strip()]
        return [fields]
    return list(fields)


def _field_text(field: FieldSpec, types: dict[str, T.DataType]) -> Column:
    if isinstance(field, Column):
        return field.cast("string")
    return to_text(F.col(field), types.get(field.lower()))


def joined_key_text(
    fields: FieldSpec | Sequence[FieldSpec],
    schema: T.StructType | None = None,
    config: VaultConfig = DEFAULT,
    null_token: str = "",
) -> tuple[Column, str]:
    """The separator-joined text of a business key and the text of one with only empty fields."""
    items = _as_list(fields)
    if not items:
        raise ValueError("a business key needs at least one field")
    types = _field_types(schema)
    parts = [F.coalesce(_field_text(f, types), F.lit(null_token)) for f in items]
    sep = config.key_separator
    return F.concat_ws(sep, *parts), sep * (len(items) - 1)


def zero_key(config: VaultConfig = DEFAULT) -> Column:
    """The ghost key as a binary literal."""
    return F.lit(bytearray(config.ghost_hk))


def natural_key(
    fields: FieldSpec | Sequence[FieldSpec],
    schema: T.StructType | None = None,
    config: VaultConfig = DEFAULT,
) -> Column:
    """Readable dash-joined business key; an empty key gives the '0' fallback text."""
    joined, empty = joined_key_text(fields, schema, config)
    return F.coalesce(F.nullif(joined, F.lit(empty)), F.lit(config.natural_key_fallback))


def surrogate_key(
    fields: FieldSpec | Sequence[FieldSpec],
    schema: T.StructType | None = None,
    config: VaultConfig = DEFAULT,
    null_token: str | None = None,
) -> Column:
    """16-byte MD5 of the joined business key; an empty key gives the ghost key.

    ``null_token`` (by default the vault's ``key_null``) stands for NULL fields
    of a key that is not empty, for vaults whose stored keys were hashed with
    such a marker.
    """
    null_token = config.key_null if null_token is None else null_token
    joined, empty = joined_key_text(fields, schema, config)
    text = F.when(joined != F.lit(empty), joined)
    if null_token:
        text = F.when(text.isNotNull(), joined_key_text(fields, schema, config, null_token)[0])
    return F.coalesce(F.unhex(F.md5(text)), zero_key(config))


def integer_key(
    fields: FieldSpec | Sequence[FieldSpec],
    schema: T.StructType | None = None,
    config: VaultConfig = DEFAULT,
) -> Column:
    """Last 8 bytes of the MD5 of the natural key, read as an unsigned big-endian number.

    The result is a ``decimal(20,0)`` because half of the values exceed a signed long.
    The ghost's natural key text is hashed too, so its integer key is not 0.
    """
    digest_hex = F.md5(natural_key(fields, schema, config))
    return F.conv(F.substring(digest_hex, 17, 16), 16, 10).cast(T.DecimalType(20, 0))


def hash_columns(
    df: DataFrame,
    spec: Mapping[str, FieldSpec | Sequence[FieldSpec] | Mapping[str, Sequence[str]]],
    config: VaultConfig = DEFAULT,
) -> DataFrame:
    """Add many surrogate keys in one projection.

    ``spec`` maps each key name to its fields: a list, a comma-separated
    string, a single column, or ``{"exclude": [...]}`` meaning every other
    column of ``df``.
    """
    columns = {}
    for name, fields in spec.items():
        if isinstance(fields, Mapping):
            excluded = {c.lower() for c in fields.get("exclude", [])}
            fields = [c for c in df.columns if c.lower() not in excluded]
        columns[name] = surrogate_key(fields, df.schema, config)
    return df.withColumns(columns)


def _payload_items(
    columns: PayloadItem | Sequence[PayloadItem] | Mapping[str, FieldSpec],
) -> list[tuple[str, FieldSpec]]:
    if isinstance(columns, Mapping):
        return [(name, spec) for name, spec in columns.items()]
    if isinstance(columns, (str, tuple)):
        columns = [columns]
    items: list[tuple[str, FieldSpec]] = []
    for item in columns:
        if isinstance(item, tuple):
            items.append((item[0], item[1]))
        else:
            items.append((item, item))
    return items


def sort_payload_names(names: Iterable[str]) -> list[str]:
    """Hashdiff column order: by name, ignoring case (so ``A_B`` sorts before ``AB``)."""
    return sorted(names, key=str.lower)


def _normalized(value: Column, case_sensitive: bool) -> Column:
    trimmed = F.trim(value)
    if not case_sensitive:
        trimmed = F.upper(trimmed)
    return F.nullif(trimmed, F.lit(""))


def compared_text(name: str, schema: T.StructType, case_sensitive: bool = False) -> Column:
    """A column as hashdiffs see it: equal texts are no change."""
    return _normalized(to_text(F.col(name), _field_types(schema).get(name.lower())), case_sensitive)


def hashdiff(
    columns: PayloadItem | Sequence[PayloadItem] | Mapping[str, FieldSpec],
    schema: T.StructType | None = None,
    case_sensitive: bool = False,
    exclude: Iterable[str] = (),
    config: VaultConfig = DEFAULT,
    concat_string: str | None = None,
    null_placeholder_string: str | None = None,
) -> Column:
    """Fingerprint of a payload, used to detect attribute changes.

    ``columns`` lists column names, ``(name, Column)`` pairs for constants and
    expressions, or a mapping of names to either. A single bare name gives the
    one-column form, which has no NULL token: a blank value hashes to NULL.
    Excluded names are matched ignoring case; excluding everything is an error.
    """
    single = isinstance(columns, str) and "," not in columns
    items = _payload_items(_as_list(columns) if isinstance(columns, str) else columns)
    excluded = {e.lower() for e in exclude}
    items = [it for it in items if it[0].lower() not in excluded]
    if not items:
        raise ValueError("hashdiff has no columns left after exclusion")
    types = _field_types(schema)
    order = {name: i for i, name in enumerate(sort_payload_names([n for n, _ in items]))}
    items.sort(key=lambda it: order[it[0]])

    def text_of(spec: FieldSpec) -> Column:
        if isinstance(spec, Column):
            return spec.cast("string")
        return to_text(F.col(spec), types.get(spec.lower()))

    if single and len(items) == 1:
        return F.unhex(F.md5(_normalized(text_of(items[0][1]), case_sensitive)))
    sep = config.concat_string if concat_string is None else concat_string
    token = config.null_placeholder_string if null_placeholder_string is None else null_placeholder_string
    parts = [F.coalesce(_normalized(text_of(spec), case_sensitive), F.lit(token)) for _, spec in items]
    return F.unhex(F.md5(F.concat_ws(sep, *parts)))
