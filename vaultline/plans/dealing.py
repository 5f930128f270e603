"""Snapshots dealt out by hash key once per run, for all targets that compare by that key.

A hub, its satellites and its effectivity all bring the rows of a snapshot
together with stored rows of the same hash key. Instead of shuffling the snapshot
for each of them, a run deals it out once; the loads it appends are stored in the
same buckets, so stored rows are not shuffled either.
"""

from __future__ import annotations

import threading
from collections import Counter
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.config import VaultConfig
from vaultline.functions.keys import surrogate_key
from vaultline.operators.ranking import top_per_key
from vaultline.operators.staging import stage
from vaultline.plans.model import Target, metadata
from vaultline.sources.extracts import ExtractDir
from vaultline.sources.store import Buckets

#: Size of the extract files, all batches together, for which one bucket is made.
BUCKET_BYTES = 16 << 20


def is_dealt(target: Target) -> bool:
    """Whether a target takes dealt snapshots.

    Columns of a target's own are staged for it alone.
    """
    return not (target.derived or target.keys or target.hash_inputs)


class DealtSnapshots:
    """The snapshots of one run; each stays on the executors' disks until every target has loaded it.

    With ``keep`` they stay until ``close``, for runs that load the same batches again.
    """

    def __init__(self, extracts: ExtractDir, targets: tuple[Target, ...], config: VaultConfig, keep: bool = False):
        self._extracts, self._config, self._keep = extracts, config, keep
        self._targets = [t for t in targets if is_dealt(t)]
        self._frames: dict[tuple[tuple[str, ...], str, int], DataFrame] = {}
        self._turns: dict[tuple[tuple[str, ...], str, int], threading.Lock] = {}
        self._done: Counter = Counter()
        self._buckets: dict[str, Buckets] = {}
        self._lock = threading.Lock()

    def __enter__(self) -> DealtSnapshots:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def _users(self, sources: tuple[str, ...], hk: str) -> list[Target]:
        return [t for t in self._targets if t.hk == hk and t.sources == sources]

    def buckets(self, target: Target) -> Buckets | None:
        """How the rows of a target are dealt out; None if they are not."""
        if not is_dealt(target):
            return None
        with self._lock:
            if target.hk not in self._buckets:
                sources = {s for t in self._targets if t.hk == target.hk for s in t.sources}
                size = max(self._extracts.bytes(s) for s in sources)
                self._buckets[target.hk] = Buckets(target.hk, 1 << (size // BUCKET_BYTES).bit_length())
            return self._buckets[target.hk]

    def stages(self, target: Target, batch_no: int) -> list[DataFrame]:
        """The stage of one batch for a target, dealt out by the target's hash key; it holds the rows of all its sources."""
        count = self.buckets(target).count
        key = (target.sources, target.hk, batch_no)
        with self._lock:
            turn = self._turns.setdefault(key, threading.Lock())
        with turn:
            if key not in self._frames:
                frame = self._deal(*key, count)
                frame.count()  # Spark plans with the buckets of a kept table only once it is there.
                self._frames[key] = frame
            frame = self._frames[key]
        # Keys of other hubs are hashed after the shuffle too.
        others = {k: surrogate_key(list(fields), frame.schema, self._config)
                  for k, fields in target.hash_keys.items() if k != target.hk}
        return [frame.withColumns(others) if others else frame]

    def _deal(self, sources: tuple[str, ...], hk: str, batch_no: int, count: int) -> DataFrame:
        users = self._users(sources, hk)
        needed = {self._config.ldts, self._config.source}
        for t in users:
            needed |= {*t.payload_for(batch_no), *t.member_keys, *(f for fields in t.hash_keys.values() for f in fields)}
        parts = [stage(self._extracts.batch(s, batch_no), derived=metadata(self._config), config=self._config) for s in sources]
        rows = reduce(DataFrame.unionByName, [p.select(*[c for c in p.columns if c in needed]) for p in parts])
        if len(sources) > 1:
            # Such targets take the first sighting of a key, so few rows are left of many.
            rows = top_per_key(rows, users[0].hash_keys[hk], [F.col(self._config.ldts).asc_nulls_last(), F.col(self._config.source).asc_nulls_last()])
        # Rows are sent with their business key alone and hashed again on arrival: hashes do not compress.
        key = surrogate_key(list(users[0].hash_keys[hk]), rows.schema, self._config)
        return rows.repartition(count, key).withColumn(hk, key).persist(StorageLevel.DISK_ONLY)

    def loaded(self, target: Target, batch_no: int) -> None:
        """A target is done with a batch; the snapshot goes when it was the last one."""
        if self._keep or not is_dealt(target):
            return
        key = (target.sources, target.hk, batch_no)
        with self._lock:
            self._done[key] += 1
            last = self._done[key] == len(self._users(target.sources, target.hk))
            frame = self._frames.pop(key, None) if last else None
        if frame is not None:
            frame.unpersist()

    def close(self) -> None:
        with self._lock:
            frames, self._frames = list(self._frames.values()), {}
        for frame in frames:
            frame.unpersist()
