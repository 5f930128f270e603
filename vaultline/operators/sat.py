"""Satellite loader: versions of descriptive attributes per hash key.

A staged row is appended when its key has no stored version, or when its
hashdiff differs from the key's latest stored version and it is later than
that version. Each staged row is compared with the stored state only, never
with other staged rows (a stage is expected to hold one row per key).

With the high-water mark on, an incremental load first drops every staged
row whose load time is not later than the newest stored row; an empty target
has no mark and filters nothing.

Plan: the latest version per key, without its payload, meets the stage in one
left join. Staged rows are fingerprinted after that join: a fingerprint does
not compress, so it is not sent with every row of a snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.functions.keys import hashdiff, zero_key
from vaultline.operators.ranking import top_per_key


class UniqueKeyViolation(ValueError):
    """A stage holds keys whose versions a satellite load cannot order."""


def with_hashdiff(
    stage: DataFrame,
    hk: str | Sequence[str],
    payload: Sequence[str],
    hashdiff_name: str,
    case_sensitive: bool = False,
    exclude: Iterable[str] = (),
    config: VaultConfig = DEFAULT,
    hashdiff_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Project a stage to satellite columns: keys, hashdiff, load time, source, payload.

    The hashdiff is always computed here from the payload, never read from the
    stage. ``hashdiff_columns`` replaces the hashed form of some payload columns
    (for example a double hashed as a fixed-scale decimal) while the stored
    payload keeps the delivered values.
    """
    keys = [hk] if isinstance(hk, str) else list(hk)
    inputs: list = []
    for c in payload:
        if hashdiff_columns and c in hashdiff_columns:
            inputs.append((c, hashdiff_columns[c]))
        else:
            inputs.append(c)
    hd = hashdiff(inputs, stage.schema, case_sensitive, exclude, config)
    return stage.select(
        *[F.col(k) for k in keys],
        hd.alias(hashdiff_name),
        F.col(config.ldts),
        F.col(config.source),
        *[F.col(c) for c in payload],
    )


def high_water_mark(existing: DataFrame, config: VaultConfig = DEFAULT) -> Column:
    """The newest stored load time, as a scalar subquery evaluated once per load."""
    return existing.agg(F.max(config.ldts)).scalar()


def apply_high_water_mark(
    staged: DataFrame,
    existing: DataFrame,
    config: VaultConfig = DEFAULT,
    mark: Column | None = None,
) -> DataFrame:
    """Drop staged rows not later than the target's newest row; no mark filters nothing.

    ``mark`` may be given when it is known without reading the target (for
    example from load statistics); as a literal it is also pushed down to the
    scan of the extract.
    """
    floor = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    mark = high_water_mark(existing, config) if mark is None else mark
    return staged.filter(F.col(config.ldts) > F.coalesce(mark, floor))


def latest_versions(
    existing: DataFrame,
    keys: Sequence[str],
    hashdiff_name: str,
    config: VaultConfig = DEFAULT,
    deleted_first: bool = False,
) -> DataFrame:
    """Latest stored row per key: newest load time; ties by hashdiff, source, then the other columns.

    For multi-active satellites a deleted row wins a tie on load time.
    """
    order = [F.col(config.ldts).desc_nulls_last()]
    if deleted_first:
        order.append(F.col(config.is_deleted).desc_nulls_last())
    order += [F.col(hashdiff_name).asc_nulls_last(), F.col(config.source).asc_nulls_last()]
    named = {c.lower() for c in (*keys, hashdiff_name, config.ldts, config.source)}
    order += [F.col(f.name).asc_nulls_last() for f in existing.schema
              if f.name.lower() not in named and "map<" not in f.dataType.simpleString()]
    return top_per_key(existing, keys, order)


def unique_violations(
    staged: DataFrame,
    hk: str,
    hashdiff_name: str,
    config: VaultConfig = DEFAULT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keys a satellite load cannot order: several versions in one stage, or the zero key.

    A version is a distinct (load time, hashdiff) pair, so cosmetic variants
    with equal hashdiffs count once. The ghost record itself is not reported.
    """
    ghost = (F.col(hk) == zero_key(config)) & (F.col(config.source) == F.lit(config.ghost_source)) & (
        F.col(config.ldts) == F.lit(config.ghost_ts).cast("timestamp_ntz")
    )
    rows = staged.filter(~ghost)
    grouped = rows.groupBy(*by, hk).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_distinct(F.col(config.ldts), F.col(hashdiff_name)).alias("versions"),
    )
    return grouped.filter((F.col("versions") > 1) | (F.col(hk) == zero_key(config)))


def sat(
    stage: DataFrame,
    hk: str,
    payload: Sequence[str],
    hashdiff_name: str,
    existing: DataFrame | None = None,
    high_water_mark_on: bool | None = None,
    case_sensitive: bool = False,
    exclude: Iterable[str] = (),
    check_unique: bool = False,
    config: VaultConfig = DEFAULT,
    hashdiff_columns: Mapping[str, Column] | None = None,
    mark: Column | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Rows to append to a satellite for one staged batch.

    ``existing`` is the stored satellite, or None for a first load. An
    ``existing`` that is empty behaves as a first load. ``mark`` is the
    target's newest load time when already known; otherwise it is computed
    from ``existing``. ``latest`` is the latest stored row per key when it is
    maintained beside the history (see ``current_state``); the history is
    then not ranked.
    """
    if check_unique or existing is None:
        staged = with_hashdiff(
            stage, hk, payload, hashdiff_name, case_sensitive, exclude, config, hashdiff_columns
        )
    if check_unique:
        bad = unique_violations(staged, hk, hashdiff_name, config).limit(1).collect()
        if bad:
            raise UniqueKeyViolation(f"stage holds keys with several versions: {bad[0].asDict()}")
    if existing is None:
        return staged.distinct()

    mark_on = config.high_water_mark if high_water_mark_on is None else high_water_mark_on
    if mark_on:
        stage = apply_high_water_mark(stage, existing, config, mark)

    if latest is None:
        stored = existing.select(hk, hashdiff_name, config.ldts, config.source)
        latest = latest_versions(stored, [hk], hashdiff_name, config)
    latest = latest.select(
        F.col(hk),
        F.col(hashdiff_name).alias("__p_hd"),
        F.col(config.ldts).alias("__p_ldts"),
    )
    before = ["__p_hd", "__p_ldts"]
    compared = with_hashdiff(
        stage.join(latest, on=hk, how="left"), hk, [*payload, *before], hashdiff_name, case_sensitive,
        [*exclude, *before], config, hashdiff_columns,
    )
    changed = (F.col(hashdiff_name) != F.col("__p_hd")) & (F.col(config.ldts) > F.col("__p_ldts"))
    keep = F.col("__p_hd").isNull() | changed
    return compared.filter(keep).drop(*before).distinct()


def sat_from_archive(
    stage: DataFrame,
    hk: str,
    payload: Sequence[str],
    hashdiff_name: str,
    extract_order: str,
    case_sensitive: bool = False,
    exclude: Iterable[str] = (),
    config: VaultConfig = DEFAULT,
) -> DataFrame:
    """Rows that fill an empty satellite from a stage holding many versions of each key.

    ``sat`` compares staged rows with stored ones only, so it would keep every
    version of an archive. Here a key's rows are put in order of load time and
    a row is kept if it is the first or its hashdiff differs from the row just
    before; going back to earlier values is a change. Of rows with the same
    load time the one with the greatest ``extract_order`` (a column of the
    stage) counts. Repeated rows and the order of the input make no difference.
    """
    rows = with_hashdiff(stage.withColumn("__extract", F.col(extract_order)), hk, [*payload, "__extract"], hashdiff_name,
                         case_sensitive, [*exclude, "__extract"], config)
    rest = [F.col(c).asc_nulls_last() for c in (hashdiff_name, config.source, *payload)]
    rows = top_per_key(rows, [hk, config.ldts], [F.col("__extract").desc_nulls_last(), *rest]).drop("__extract")
    before = F.lag(F.struct(hashdiff_name)).over(Window.partitionBy(hk).orderBy(config.ldts))
    return (rows.withColumn("__before", before)
            .where(F.col("__before").isNull() | ~F.col(hashdiff_name).eqNullSafe(F.col(f"__before.{hashdiff_name}"))).drop("__before"))
