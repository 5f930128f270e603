"""Running loads: batch by batch, target by target, restartable.

A load of batch ``b`` into target ``t`` stages the batch's extracts, reads
``t``'s stored rows, computes the rows to append and commits them as
``t``'s load ``b`` (see ``VaultStore``). Each target loads its batches
strictly in order, and targets load in parallel: effectivity satellites
never read hubs or links, so no target depends on another.

Because every committed load is recorded by its folder, a stopped run
restarts where it stopped: committed loads are skipped, never re-applied,
and partly written loads are never visible. Targets that read missing keys as
deleted skip snapshots the extract log marks as partial. A batch that one of a
target's sources has not delivered yet holds that target back, so nothing reads
as deleted and nothing is lost; it goes on when the source arrives. Deletions
are dated with the batch's ``loaded_at``.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.operators.clock import timestamp_literal, wall_clock
from vaultline.plans.dealing import DealtSnapshots
from vaultline.plans.model import TARGETS, Target, current_state, rows_to_append, stage_for
from vaultline.sources.extracts import (
    BatchInfo,
    ExtractDir,
    batch_catalog,
    delivered_batches,
)
from vaultline.sources.store import Buckets, Committed, VaultStore


T_ = TypeVar("T_")

_LOG = logging.getLogger(__name__)

#: Up to how many stored rows per row of the kept state the whole history is ranked instead of state and new loads.
HISTORY_PER_STATE = 4

# Called with their vault after loads were committed to its store or a rebuild
# was published, for example to re-register published views. Keyed by store root.
_AFTER_LOADS: dict[str, list[tuple["Vault", Callable[["Vault"], None]]]] = {}


def after_loads(vault: "Vault", hook: Callable[["Vault"], None]) -> None:
    """Call ``hook`` with ``vault`` whenever the tables of its store have changed."""
    _AFTER_LOADS.setdefault(vault.store.root, []).append((vault, hook))


def tables_changed(store: VaultStore) -> None:
    """Run the hooks of every vault over ``store``."""
    for vault, hook in _AFTER_LOADS.get(store.root, []):
        hook(vault)


# Per source, the batches it holds rows of.
Delivered = dict[str, set[int]]


class OutOfOrderLoad(RuntimeError):
    """A batch was offered to a target before the batches preceding it."""


class LoadStopped(RuntimeError):
    """A run was stopped after a given number of target loads."""


@dataclass(frozen=True)
class Vault:
    """A stored vault: its targets, their store and the extracts that feed them."""

    store: VaultStore
    extracts: ExtractDir
    targets: tuple[Target, ...] = TARGETS
    config: VaultConfig = DEFAULT
    parallelism: int = 8
    # Keep each satellite's latest row per key beside its history, so the next run
    # reads that state instead of ranking the whole history.
    keep_current: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def catalog(self) -> dict[tuple[int, str], BatchInfo]:
        return batch_catalog(self.extracts)

    def batches(self, catalog: dict[tuple[int, str], BatchInfo]) -> list[int]:
        return sorted({b for b, _ in catalog})


def skipped(target: Target, batch_no: int, catalog: dict[tuple[int, str], BatchInfo]) -> bool:
    """Whether ``target`` leaves ``batch_no`` out: a partial snapshot would read as mass deletion."""
    if not target.reads_snapshots:
        return False
    return any(not catalog[(batch_no, s)].complete for s in target.sources if (batch_no, s) in catalog)


def missing_sources(target: Target, batch_no: int, catalog, delivered: Delivered) -> list[str]:
    """The sources of a target that are not logged or hold no rows of a batch."""
    return [s for s in target.sources if (batch_no, s) not in catalog or batch_no not in delivered[s]]


def processed_upto(vault: Vault, target: Target, catalog, batches: Sequence[int], gen=None) -> int:
    """Greatest batch ``k`` such that ``target`` has handled every batch up to ``k``."""
    done = set(vault.store.loads(target.name, gen))
    k = 0
    for b in batches:
        if b in done or skipped(target, b, catalog):
            k = b
        else:
            break
    return k


def stages_of(vault: Vault, target: Target, batch_no: int) -> list[DataFrame]:
    return [stage_for(target, vault.extracts.batch(s, batch_no), vault.config) for s in target.sources]


def clock_of(target: Target, batch_no: int, catalog) -> str:
    """The run clock of a batch: its ``loaded_at`` in the extract log."""
    return catalog[(batch_no, target.sources[0])].loaded_at


def load_target(
    vault: Vault,
    target: Target,
    batch_no: int,
    catalog: dict[tuple[int, str], BatchInfo],
    gen: int | None = None,
    as_of: str | None = None,
    keep: bool = True,
    snapshots: DealtSnapshots | None = None,
) -> Committed | None:
    """Load one batch into one target; None if the target skips that batch.

    A batch already committed is reported from the store and not applied again.
    ``keep`` writes the latest row per key after the load; a run of several
    loads does so once, after its last. ``snapshots`` are shared with the other
    targets of a run.
    """
    if skipped(target, batch_no, catalog):
        return None
    store, began = vault.store, time.monotonic()
    if batch_no in store.loads(target.name, gen):
        return Committed(target.name, batch_no, store.count_load(target.name, batch_no, gen), False)
    batches = vault.batches(catalog)
    ready = processed_upto(vault, target, catalog, batches, gen)
    expected = next((b for b in batches if b > ready and not skipped(target, b, catalog)), None)
    if expected != batch_no:
        raise OutOfOrderLoad(f"{target.name}: batch {batch_no} offered, next is {expected}")
    if as_of is None and target.wall_clock:
        clock = wall_clock()
    else:
        clock = timestamp_literal(as_of or clock_of(target, batch_no, catalog))
    buckets = None if snapshots is None else snapshots.buckets(target)
    delta = _delta(vault, target, batch_no, clock, gen, snapshots)
    committed = store.append(target.name, batch_no, delta, gen, max_columns=[vault.config.ldts], buckets=buckets)
    if keep and committed.applied:
        keep_state(vault, target, gen, buckets)
    return replace(committed, seconds=time.monotonic() - began)


def _delta(
    vault: Vault, target: Target, batch_no: int, clock: Column, gen: int | None = None, snapshots: DealtSnapshots | None = None
) -> DataFrame:
    """The rows that loading one batch appends to what a target holds now."""
    existing = vault.store.read(target.name, gen=gen)
    dealt = snapshots is not None and snapshots.buckets(target) is not None
    stages = snapshots.stages(target, batch_no) if dealt else stages_of(vault, target, batch_no)
    mark = known_mark(vault.store, target, existing, vault.config, gen)
    rows, is_latest = recent_rows(vault, target, existing, gen)
    return rows_to_append(target, stages, rows, clock, vault.config, batch_no, mark, rows if is_latest else None)


def recent_rows(vault: Vault, target: Target, existing: DataFrame | None, gen: int | None = None) -> tuple[DataFrame | None, bool]:
    """Stored rows that hold the latest one of every key, and whether they hold no others.

    These are the newest kept state and the rows of the loads after it, or the
    whole history if no state was kept. State and loads must be shuffled to be
    ranked together, a history stored in buckets need not; so that is taken while
    it is at most ``HISTORY_PER_STATE`` times as long as the state.
    """
    if existing is None:
        return None, False
    if not _keeps_state(vault, target):
        return _history(vault, target, existing, gen), False
    newer: list[DataFrame] = []
    for b in reversed(vault.store.loads(target.name, gen)):
        state = vault.store.read_current(target.name, b, gen, dealt=not newer)
        if state is not None:
            dealt = vault.store.read_dealt(target.name, gen) if newer else None
            if dealt is not None:
                held = sum(vault.store.count_load(target.name, n, gen) for n in vault.store.loads(target.name, gen))
                if held <= HISTORY_PER_STATE * state.count():
                    return dealt, False
            return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), newer, state), not newer
        if vault.store.count_load(target.name, b, gen):
            newer.append(vault.store.read_load(target.name, b, gen))
    return _history(vault, target, existing, gen), False


def _history(vault: Vault, target: Target, existing: DataFrame, gen: int | None) -> DataFrame:
    """All stored rows, by their buckets where the store has them."""
    dealt = vault.store.read_dealt(target.name, gen)
    return existing if dealt is None else dealt


def previous_state(vault: Vault, target: Target) -> DataFrame | None:
    """A satellite's latest row per key after its last load; None if it holds no load."""
    rows, is_latest = recent_rows(vault, target, vault.store.read(target.name))
    return rows if rows is None or is_latest else current_state(target, rows, vault.config)


def _keeps_state(vault: Vault, target: Target) -> bool:
    return vault.keep_current and target.kind in ("sat", "msat", "esat")


def keep_state(vault: Vault, target: Target, gen: int | None = None, buckets: Buckets | None = None) -> None:
    """Write a satellite's latest row per key after its last load that appended rows, unless it is kept already."""
    store = vault.store
    rows, is_latest = recent_rows(vault, target, store.read(target.name, gen=gen), gen)
    if rows is None or is_latest or not _keeps_state(vault, target):
        return
    last = next((b for b in reversed(store.loads(target.name, gen)) if store.count_load(target.name, b, gen)), None)
    if last is not None:
        store.write_current(target.name, last, current_state(target, rows, vault.config), gen, buckets)


def known_mark(store: VaultStore, target: Target, existing, config: VaultConfig, gen=None):
    """A satellite's high-water mark from load statistics, as a literal; None to compute it."""
    if target.kind != "sat" or not (target.high_water_mark and config.high_water_mark) or existing is None:
        return None
    try:
        value = store.max_value(target.name, config.ldts, gen)
    except LookupError:
        return None
    return None if value is None else timestamp_literal(value)


def in_parallel(jobs: Iterable[Callable[[], T_]], parallelism: int = 8) -> list[T_]:
    """Run independent Spark actions from a pool of driver threads; results in job order.

    Spark schedules jobs from several threads concurrently, so small loads of
    different targets overlap instead of queueing behind each other.
    """
    jobs = list(jobs)
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(lambda job: job(), jobs))


def _parallel(vault: Vault, jobs: Iterable[Callable[[], Committed | None]]) -> list[Committed]:
    return [r for r in in_parallel(jobs, vault.parallelism) if r is not None]


def check_intake(vault: Vault) -> Delivered:
    """Before loading: every source has its declared schema and only logged batches.

    Returns the batches each source has delivered.
    """
    def check(source: str) -> set[int]:
        vault.extracts.check_schema(source)
        return delivered_batches(vault.extracts, source)

    sources = sorted({s for t in vault.targets for s in t.sources})
    return dict(zip(sources, in_parallel([(lambda s=s: check(s)) for s in sources], vault.parallelism), strict=True))


def _held(target: Target, batch_no: int, catalog, delivered: Delivered) -> bool:
    if missing := missing_sources(target, batch_no, catalog, delivered):
        _LOG.warning("%s waits at batch %s for %s", target.name, batch_no, ", ".join(missing))
    return bool(missing)


def dealt_snapshots(vault: Vault, keep: bool = False) -> DealtSnapshots:
    return DealtSnapshots(vault.extracts, vault.targets, vault.config, keep)


def run(
    vault: Vault,
    upto: int | None = None,
    stop_after: int | None = None,
    gen: dict[str, int] | None = None,
    snapshots: DealtSnapshots | None = None,
) -> list[Committed]:
    """Load every batch (up to ``upto``) in order into every target.

    Each target loads its batches strictly in order; different targets are
    independent (no loader reads another target), so their chains run
    concurrently and a slow target never holds back the others.

    Restartable: loads committed by an earlier run are skipped. ``stop_after``
    ends the run with ``LoadStopped`` once that many new loads have been
    committed, for maintenance windows. A target stops before a batch that a
    source of it has not delivered. ``snapshots`` may be given to share them
    between runs over the same batches.
    """
    if snapshots is None:
        with dealt_snapshots(vault) as own:
            return run(vault, upto, stop_after, gen, own)
    catalog = vault.catalog()
    delivered = check_intake(vault)
    batches = [b for b in vault.batches(catalog) if upto is None or b <= upto]
    budget = [stop_after]
    lock = threading.Lock()
    stopped = threading.Event()

    def chain(t: Target) -> list[Committed]:
        g = (gen or {}).get(t.name)
        out = []
        for b in batches:
            if skipped(t, b, catalog):
                continue
            if _held(t, b, catalog, delivered):
                break
            if stop_after is not None and b not in vault.store.loads(t.name, g):
                with lock:
                    if budget[0] <= 0:
                        stopped.set()
                        return out
                    budget[0] -= 1
            out.append(load_target(vault, t, b, catalog, g, keep=False, snapshots=snapshots))
            snapshots.loaded(t, b)
        if any(c.applied for c in out):
            keep_state(vault, t, g, snapshots.buckets(t))
        return out

    results = in_parallel([(lambda t=t: chain(t)) for t in vault.targets], vault.parallelism)
    committed = sorted((c for cs in results for c in cs), key=lambda c: (c.batch_no, c.target))
    if gen is None and any(c.applied for c in committed):
        tables_changed(vault.store)
    if stopped.is_set():
        raise LoadStopped(f"stopped after {stop_after} loads")
    return committed


def load_next_batch(vault: Vault) -> list[Committed]:
    """Load only the next unloaded batch into every target.

    A target that is missing or holds no load gets a first load; any other an
    incremental load against its stored rows. Targets whose sources have not
    delivered that batch wait, and do not keep the others from going on.
    """
    catalog, delivered = vault.catalog(), check_intake(vault)
    batches = vault.batches(catalog)
    following = {}
    for t in vault.targets:
        done = processed_upto(vault, t, catalog, batches)
        b = next((b for b in batches if b > done), None)
        if b is not None and not _held(t, b, catalog, delivered):
            following[t] = b
    with dealt_snapshots(vault) as snapshots:
        jobs = [(lambda t=t, b=b: load_target(vault, t, b, catalog, snapshots=snapshots))
                for t, b in following.items() if b == min(following.values())]
        results = _parallel(vault, jobs)
    if any(c.applied for c in results):
        tables_changed(vault.store)
    return results


def rerun_counts(vault: Vault, batch_no: int) -> DataFrame:
    """Rows each target *would* append if ``batch_no`` were loaded again; nothing is written.

    Loading the last batch a second time must append nothing, so this is the
    idempotence check of a loaded vault.
    """
    catalog = vault.catalog()

    def count(t: Target) -> tuple[str, int]:
        if skipped(t, batch_no, catalog):
            return (t.name, 0)
        clock = timestamp_literal(clock_of(t, batch_no, catalog))
        return (t.name, _delta(vault, t, batch_no, clock, snapshots=snapshots).count())

    with dealt_snapshots(vault) as snapshots:
        rows = in_parallel([(lambda t=t: count(t)) for t in vault.targets], vault.parallelism)
    return vault.spark.createDataFrame(rows, "target string, rows_appended bigint")


def full_refresh(vault: Vault, snapshots: DealtSnapshots | None = None) -> list[Committed]:
    """Rebuild every target from nothing by replaying all batches in order.

    The rebuild goes into a new generation of each target; when every target
    is rebuilt, each new generation is published and replaces the old one.
    """
    gens = {t.name: vault.store.new_generation(t.name) for t in vault.targets}
    results = run(vault, gen=gens, snapshots=snapshots)
    for t in vault.targets:
        vault.store.publish_generation(t.name, gens[t.name])
    tables_changed(vault.store)
    return results


def appended_rows(results: Iterable[Committed], spark: SparkSession) -> DataFrame:
    """Rows appended per target and batch, as a DataFrame."""
    rows = [(r.target, r.batch_no, r.rows) for r in results]
    return spark.createDataFrame(rows, "target string, batch_no int, rows_appended bigint").orderBy(
        "target", "batch_no"
    )


def stored_totals(vault: Vault) -> DataFrame:
    """Stored rows per target, counted by Spark from the store."""
    frames = []
    for t in vault.targets:
        df = vault.store.read(t.name)
        n = F.count(F.lit(1)).alias("rows")
        if df is None:
            frames.append(vault.spark.range(1).select(F.lit(t.name).alias("target"), F.lit(0).cast("bigint").alias("rows")))
        else:
            frames.append(df.agg(n).select(F.lit(t.name).alias("target"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_in_order(
    store: VaultStore,
    target: Target,
    loads: Sequence[tuple[Sequence[DataFrame], str | None]],
    config: VaultConfig = DEFAULT,
) -> list[Committed]:
    """Load a sequence of prepared stages into one target, load ``i`` as number ``i``.

    Each item is the stages of one load and its clock (``None`` for the
    driver's clock). For extracts that are not delivered through an extract
    log, for example snapshots taken from another system.
    """
    results = []
    for number, (stages, clock) in enumerate(loads, start=1):
        if number in store.loads(target.name):
            continue
        existing = store.read(target.name)
        as_of = wall_clock() if clock is None else timestamp_literal(clock)
        mark = known_mark(store, target, existing, config)
        delta = rows_to_append(target, list(stages), existing, as_of, config, number, mark)
        results.append(store.append(target.name, number, delta, max_columns=[config.ldts]))
    return results


def generations_differ(vault: Vault, target: str, old: int, new: int) -> DataFrame:
    """Rows that are in one generation of a target but not the other, counted both ways.

    A rebuild replays the same batches in the same order, so both counts are
    zero when it reproduced the incremental history row for row.
    """
    a = vault.store.read(target, gen=old, with_load=True)
    b = vault.store.read(target, gen=new, with_load=True)
    tagged = a.withColumn("__side", F.lit(1)).unionByName(b.withColumn("__side", F.lit(-1)))
    net = tagged.groupBy(*a.columns).agg(F.sum("__side").alias("__net"))
    return net.agg(
        F.coalesce(F.sum(F.when(F.col("__net") > 0, F.col("__net"))), F.lit(0)).alias("only_old"),
        F.coalesce(F.sum(F.when(F.col("__net") < 0, -F.col("__net"))), F.lit(0)).alias("only_new"),
    ).select(F.lit(target).alias("target"), "only_old", "only_new")
