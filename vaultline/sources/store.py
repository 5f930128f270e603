"""Stored vault targets on a shared filesystem, one committed folder per load.

Layout of a target ``t`` under the vault root::

    t/_gen_000001            marker: generation 1 is current
    t/g000001/_schema_*.json schemas of the target, the newest a superset (additive)
    t/g000001/load_no=1/     rows appended by the load of batch 1, with _stats.json
    t/g000001/load_no=2/     ...
    t/g000001/_current/load_no=2/  optional: latest row per key after load 2, the newest two of a run
    t/g000002/_merged/       loads merged by a compaction: their rows, and loads.json with their statistics
    t/_staging/<id>/         a load being written

Loads and states can be written in buckets of a hash key (``_buckets.json`` in their
folder). Rows read from equal buckets meet without being shuffled again.

A load's rows are written to a fresh staging folder and then **renamed**
into ``load_no=<b>``. The rename is the commit: a reader, and a restarted
load run, sees either the whole load or nothing, and a committed load is
never applied twice. A crash leaves only a staging folder, which no reader
lists (names starting with ``_`` are hidden from Spark).

Partitioning history by load number lets a replay read only the loads up to
a given batch (partition pruning), and gives every run a ledger of what it
has already done.

A full refresh builds the next generation beside the current one and then
writes its marker, so readers switch to the rebuilt target in one step.
Renames are atomic on HDFS and local filesystems; on object stores that
emulate rename by copying, use a table format with its own commit protocol.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "load_no"
#: Size that data files get when loads are merged.
FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Buckets:
    """How rows are dealt out: by the hash of a key column into a number of files."""

    key: str
    count: int


def _ts_key(text: str) -> tuple[str, str]:
    """Order timestamp text ('yyyy-MM-dd HH:mm:ss[.f]') by value: whole seconds, then fraction."""
    whole, _, fraction = text.partition(".")
    return whole, fraction.ljust(6, "0")


@dataclass
class Committed:
    """Outcome of one target load."""

    target: str
    batch_no: int
    rows: int
    applied: bool
    #: Wall-clock time of the load, if it was measured.
    seconds: float = 0.0


class VaultStore:
    """Targets stored as Parquet folders under ``root``, one folder per load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        # Generations created through this object, the only ones it may remove.
        self._own: set[tuple[str, int]] = set()
        # Kept states written through this object, oldest first.
        self._states: dict[tuple[str, int], list[str]] = {}
        # Ledgers of merged loads, which never change once written.
        self._ledgers: dict[tuple[str, int], dict] = {}
        # Buckets of committed folders, which never change.
        self._buckets: dict[str, Buckets | None] = {}

    # -- filesystem helpers ------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def _touch(self, path: str, text: str = "") -> None:
        out = self._fs.create(self._Path(path), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _bucket_table(self, path: str, schema: T.StructType, buckets: Buckets) -> str:
        """Name a folder and those below it in the session's catalog, the only place where Spark takes buckets from."""
        name = f"vaultline_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                       f"CLUSTERED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS LOCATION '{location}'")
        return name

    def _write(self, rows: DataFrame, path: str, buckets: Buckets | None) -> None:
        if buckets is None:
            rows.write.parquet(path)
            return
        name = self._bucket_table(path, rows.schema, buckets)
        try:
            rows.write.insertInto(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # only the name: the files are not the catalog's
        self._touch(f"{path}/_buckets.json", json.dumps(asdict(buckets)))

    def _buckets_of(self, path: str) -> Buckets | None:
        if path not in self._buckets:
            file = f"{path}/_buckets.json"
            self._buckets[path] = Buckets(**json.loads(self._read_text(file))) if self._exists(file) else None
        return self._buckets[path]

    def _read_buckets(self, path: str, schema: T.StructType, buckets: Buckets) -> DataFrame:
        name = self._bucket_table(path, schema, buckets)
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _commit_folder(self, staging: str, final: str) -> bool:
        """Move a folder written by this run to its final name; False if another run was first.

        The rename refuses an existing target. A filesystem that moves the
        folder into the existing one instead is put right at once.
        """
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(self._Path(staging), self._Path(final), no_options)
        except Py4JJavaError:
            if not self._exists(final):
                raise
            self._fs.delete(self._Path(staging), True)
            return False
        nested = f"{final}/{staging.rsplit('/', 1)[1]}"
        if self._exists(nested):
            self._fs.delete(self._Path(nested), True)
            return False
        return True

    # -- generations ------------------------------------------------------
    def target_path(self, target: str) -> str:
        return f"{self.root}/{target}"

    def generation(self, target: str) -> int | None:
        """The current generation of a target, or None if it was never created."""
        marks = [n for n in self._list(self.target_path(target)) if n.startswith("_gen_")]
        return max(int(n[5:]) for n in marks) if marks else None

    def _gen_path(self, target: str, gen: int) -> str:
        return f"{self.target_path(target)}/g{gen:06d}"

    def exists(self, target: str) -> bool:
        return self.generation(target) is not None

    def create(self, target: str, schema: T.StructType, next_generation: bool = False) -> int:
        """Create a target (or, for a rebuild, its next generation) with no loads.

        A new generation becomes current only when ``publish_generation`` is called.
        """
        current = self.generation(target)
        if current is not None and not next_generation:
            return current
        gen = (current or 0) + 1
        self._fs.mkdirs(self._Path(self._gen_path(target, gen)))
        self._own.add((target, gen))
        self._record_schema(target, gen, schema)
        if current is None:
            self.publish_generation(target, gen)
        return gen

    def new_generation(self, target: str) -> int:
        """Reserve a generation number that no earlier rebuild used, finished or not."""
        numbers = [int(n[1:]) for n in self._list(self.target_path(target)) if re.fullmatch(r"g\d{6}", n)]
        gen = max([0, *numbers, self.generation(target) or 0]) + 1
        self._fs.mkdirs(self._Path(self._gen_path(target, gen)))
        self._own.add((target, gen))
        return gen

    def publish_generation(self, target: str, gen: int) -> None:
        marker = f"{self.target_path(target)}/_gen_{gen:06d}"
        if not self._exists(marker):
            self._touch(marker)

    def retire_generations(self, target: str) -> list[str]:
        """Remove replaced generations of a target; returns the folders that remain.

        Only generations that this store object created are removed. Folders of
        earlier runs are listed for whoever looks after the storage.
        """
        current, left = self.generation(target), []
        for name in self._list(self.target_path(target)):
            if not re.fullmatch(r"g\d{6}", name) or int(name[1:]) >= (current or 0):
                continue
            path = self._gen_path(target, int(name[1:]))
            if (target, int(name[1:])) in self._own:
                self._fs.delete(self._Path(path), True)
            else:
                left.append(path)
        return sorted(left)

    # -- loads ------------------------------------------------------------
    def loads(self, target: str, gen: int | None = None) -> list[int]:
        """Batch numbers of the committed loads of a target, in order."""
        gen = self.generation(target) if gen is None else gen
        if gen is None:
            return []
        return sorted({*self._loads_apart(target, gen), *self._merged(target, gen)["loads"]})

    def _loads_apart(self, target: str, gen: int) -> list[int]:
        """The loads that have a folder of their own."""
        prefix = f"{LOAD_COLUMN}="
        names = self._list(self._gen_path(target, gen))
        return [int(n[len(prefix):]) for n in names if n.startswith(prefix)]

    def _merged(self, target: str, gen: int) -> dict:
        """Of the loads merged by a compaction: their statistics by number (``loads``) and the folder of their ``rows``."""
        if (target, gen) not in self._ledgers:
            path = f"{self._gen_path(target, gen)}/_merged/loads.json"
            if not self._exists(path):
                return {"loads": {}}
            ledger = json.loads(self._read_text(path))
            self._ledgers[target, gen] = {**ledger, "loads": {int(b): stats for b, stats in ledger["loads"].items()}}
        return self._ledgers[target, gen]

    def _merged_rows(self, target: str, gen: int) -> DataFrame:
        schema = T.StructType([*self.schema(target, gen), T.StructField(LOAD_COLUMN, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self._gen_path(target, gen)}/_merged/{self._merged(target, gen)['rows']}")

    def _schema_files(self, target: str, gen: int) -> list[str]:
        names = self._list(self._gen_path(target, gen))
        return sorted(n for n in names if n.startswith("_schema_") and n.endswith(".json"))

    def schema(self, target: str, gen: int | None = None) -> T.StructType | None:
        """The target's schema: the newest recorded one, a superset of all older ones."""
        gen = self.generation(target) if gen is None else gen
        if gen is None:
            return None
        files = self._schema_files(target, gen)
        if not files:
            return None
        text = self._read_text(f"{self._gen_path(target, gen)}/{files[-1]}")
        return T.StructType.fromJson(json.loads(text))

    def _record_schema(self, target: str, gen: int, schema: T.StructType) -> T.StructType:
        """Record a load's schema; columns new to the target are appended (additive evolution)."""
        stored = self.schema(target, gen)
        if stored is None:
            merged = schema
        else:
            known = {f.name.lower() for f in stored.fields}
            extra = [f for f in schema.fields if f.name.lower() not in known]
            if not extra:
                return stored
            merged = T.StructType(stored.fields + extra)
        seq = len(self._schema_files(target, gen)) + 1
        self._touch(f"{self._gen_path(target, gen)}/_schema_{seq:06d}.json", merged.json())
        return merged

    def read(
        self,
        target: str,
        upto: int | None = None,
        with_load: bool = False,
        gen: int | None = None,
    ) -> DataFrame | None:
        """The stored rows of a target, or None if it is missing or holds no load.

        ``upto`` keeps the loads of batches up to that number (partition
        pruning); ``with_load`` keeps the ``load_no`` column. Rows are read
        with the target's recorded schema, so a column added by a later load
        reads NULL in older ones and no schema inference runs.
        """
        gen = self.generation(target) if gen is None else gen
        if gen is None:
            return None
        loads = self.loads(target, gen)
        if upto is not None:
            loads = [b for b in loads if b <= upto]
        if not loads:
            return None
        path = self._gen_path(target, gen)
        schema = self.schema(target, gen)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.IntegerType())]))
        else:
            reader = reader.option("mergeSchema", "true")
        if not self._merged(target, gen)["loads"]:
            df = reader.parquet(path)
        else:
            df = self._merged_rows(target, gen)
            if self._loads_apart(target, gen):
                df = df.unionByName(reader.parquet(path))
        if upto is not None:
            df = df.filter(F.col(LOAD_COLUMN) <= F.lit(upto))
        return df if with_load else df.drop(LOAD_COLUMN)

    def append(
        self,
        target: str,
        batch_no: int,
        rows: DataFrame,
        gen: int | None = None,
        max_columns: Sequence[str] = (),
        tag: str | None = None,
        buckets: Buckets | None = None,
    ) -> Committed:
        """Write the rows of one load and commit them atomically by rename.

        The write also records the load's row count and the greatest value of
        each of ``max_columns`` in ``_stats.json`` inside the load folder, so
        later loads read these figures without scanning the data. A load
        already committed for ``batch_no`` is left as it is and reported with
        its stored row count and ``applied=False``.
        """
        gen = self.create(target, rows.schema) if gen is None else gen
        final = f"{self._gen_path(target, gen)}/{LOAD_COLUMN}={batch_no}"
        if self._exists(final) or batch_no in self._merged(target, gen)["loads"]:
            return Committed(target, batch_no, self.count_load(target, batch_no, gen), False)
        staging = f"{self.target_path(target)}/_staging/{uuid.uuid4().hex}"
        observed = Observation(f"append_{target}_{batch_no}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [F.max(F.col(c)).cast("string").alias(f"max_{c}") for c in max_columns]
        self._write(rows.observe(observed, *metrics), staging, buckets)
        values = observed.get
        count = int(values.get("rows", 0) or 0)
        stats = {"rows": count, "max": {c: values.get(f"max_{c}") for c in max_columns}, "tag": tag}
        self._touch(f"{staging}/_stats.json", json.dumps(stats))
        self._fs.mkdirs(self._Path(self._gen_path(target, gen)))
        self._record_schema(target, gen, rows.schema)
        if not self._commit_folder(staging, final):
            return Committed(target, batch_no, self.count_load(target, batch_no, gen), False)
        return Committed(target, batch_no, count, True)

    def read_load(self, target: str, batch_no: int, gen: int | None = None) -> DataFrame:
        """The rows one committed load appended, with the target's schema."""
        gen = self.generation(target) if gen is None else gen
        if batch_no in self._merged(target, gen)["loads"]:
            return self._merged_rows(target, gen).filter(F.col(LOAD_COLUMN) == batch_no).drop(LOAD_COLUMN)
        path = f"{self._gen_path(target, gen)}/{LOAD_COLUMN}={batch_no}"
        schema = self.schema(target, gen)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def read_dealt(self, target: str, gen: int | None = None) -> DataFrame | None:
        """All stored rows by their buckets; None if not every load has the same ones.

        One scan covers all loads. A union of one scan per load would not do:
        Spark 4.1 takes it for dealt out by key, but joins its columnar scans end to end.
        """
        gen = self.generation(target) if gen is None else gen
        if gen is None or self._merged(target, gen)["loads"]:
            return None
        path = self._gen_path(target, gen)
        found = {self._buckets_of(f"{path}/{LOAD_COLUMN}={b}") for b in self._loads_apart(target, gen)}
        if len(found) != 1 or None in found:
            return None
        return self._read_buckets(path, self.schema(target, gen), found.pop())

    # -- compaction -----------------------------------------------------------
    def data_files(self, target: str) -> int:
        """How many data files a reader of the whole target opens."""
        rows = self.read(target)
        return 0 if rows is None else len(rows.inputFiles())

    def _bytes(self, path: str) -> int:
        return int(self._fs.getContentSummary(self._Path(path)).getLength())

    def compact(self, target: str, file_bytes: int = FILE_BYTES) -> None:
        """Merge all loads of a target into data files of about ``file_bytes``; no row changes.

        The next generation gets the merged rows, sorted by load so that readers
        of some loads skip the rest, a ledger with the statistics of every load,
        and the newest kept state alone. Readers switch to it in one step, so a
        stop before that changes nothing. Later loads get folders of their own
        again. Nothing is written if no load came since the last compaction.
        Loads must not run meanwhile.
        """
        gen = self.generation(target)
        apart = [] if gen is None else self._loads_apart(target, gen)
        if not apart:
            return
        loads, schema, old = self.loads(target, gen), self.schema(target, gen), self._gen_path(target, gen)
        stats = {b: self._load_stats(target, b, gen) or {"rows": self.count_load(target, b, gen)} for b in loads}
        rows, state = self.read(target, with_load=True, gen=gen), self.latest_state(target, gen)
        size = sum(self._bytes(f"{old}/{LOAD_COLUMN}={b}") for b in apart)
        if len(apart) < len(loads):
            size += self._bytes(f"{old}/_merged")

        new = self.new_generation(target)
        self._record_schema(target, new, schema)
        # A key that holds many rows of one load is cut by the hash of the whole row.
        hashed = F.xxhash64(*[f.name for f in schema if "map<" not in f.dataType.simpleString()])
        needed, files = max(1, math.ceil(size / file_bytes)), 0
        # Small files take more room than their rows need. Should more than a tenth of the new files be too many, write once more.
        while not files or needed * 10 < files * 9:
            files, name = needed, f"rows-{needed}"
            parts = rows.repartition(1) if files == 1 else rows.repartitionByRange(files, LOAD_COLUMN, rows.columns[0], hashed)
            path = f"{self._gen_path(target, new)}/_merged/{name}"
            parts.sortWithinPartitions(LOAD_COLUMN, rows.columns[0]).write.parquet(path)
            needed = max(1, math.ceil(self._bytes(path) / file_bytes))
        written, expected = self.spark.read.parquet(path).count(), sum(s["rows"] for s in stats.values())
        if written != expected:
            raise RuntimeError(f"{target}: {written} rows merged of {expected}; the target stays as it was")
        self._touch(f"{self._gen_path(target, new)}/_merged/loads.json", json.dumps({"rows": name, "loads": stats}))
        if state is not None:
            self.write_current(target, loads[-1], state.coalesce(files), new)
        self.publish_generation(target, new)

    # -- current state ------------------------------------------------------
    def _current_path(self, target: str, batch_no: int, gen: int) -> str:
        return f"{self._gen_path(target, gen)}/_current/{LOAD_COLUMN}={batch_no}"

    def read_current(self, target: str, batch_no: int, gen: int | None = None, dealt: bool = False) -> DataFrame | None:
        """The latest row per key as of load ``batch_no``, if it was written; ``dealt`` reads it by its buckets."""
        gen = self.generation(target) if gen is None else gen
        if gen is None:
            return None
        path = self._current_path(target, batch_no, gen)
        if not self._exists(f"{path}/_SUCCESS"):
            return None
        rows, buckets = self.spark.read.parquet(path), self._buckets_of(path) if dealt else None
        return rows if buckets is None else self._read_buckets(path, rows.schema, buckets)

    def latest_state(self, target: str, gen: int | None = None) -> DataFrame | None:
        """The latest row per key after the last load; None if it was not kept.

        Loads that appended nothing write no state, so the one before still holds.
        """
        gen = self.generation(target) if gen is None else gen
        for batch_no in reversed(self.loads(target, gen)):
            state = self.read_current(target, batch_no, gen)
            if state is not None or self.count_load(target, batch_no, gen):
                return state
        return None

    def write_current(
        self, target: str, batch_no: int, rows: DataFrame, gen: int | None = None, buckets: Buckets | None = None
    ) -> None:
        """Commit the latest row per key as of load ``batch_no`` (staging folder, then rename)."""
        gen = self.generation(target) if gen is None else gen
        final = self._current_path(target, batch_no, gen)
        if self._exists(final):
            return
        staging = f"{self.target_path(target)}/_staging/{uuid.uuid4().hex}"
        self._write(rows, staging, buckets)
        self._fs.mkdirs(self._Path(f"{self._gen_path(target, gen)}/_current"))
        if not self._commit_folder(staging, final):
            return
        # Readers may still hold the state before this one; older ones of this run go.
        own = self._states.setdefault((target, gen), [])
        own.append(final)
        while len(own) > 2:
            self._fs.delete(self._Path(own.pop(0)), True)

    def _load_stats(self, target: str, batch_no: int, gen: int) -> dict | None:
        path = f"{self._gen_path(target, gen)}/{LOAD_COLUMN}={batch_no}/_stats.json"
        if not self._exists(path):
            return self._merged(target, gen)["loads"].get(batch_no)
        return json.loads(self._read_text(path))

    def load_tag(self, target: str, batch_no: int) -> str | None:
        """What a committed load was tagged with."""
        return (self._load_stats(target, batch_no, self.generation(target)) or {}).get("tag")

    def has_tag(self, target: str, tag: str, gen: int | None = None) -> bool:
        """Whether a committed load of the target carries ``tag`` (for example a micro-batch id)."""
        gen = self.generation(target) if gen is None else gen
        if gen is None:
            return False
        for b in self.loads(target, gen):
            stats = self._load_stats(target, b, gen)
            if stats is not None and stats.get("tag") == tag:
                return True
        return False

    def max_value(self, target: str, column: str, gen: int | None = None) -> str | None:
        """Greatest recorded value of ``column`` over all committed loads, from load stats.

        Returns None when the target holds no load; raises ``LookupError`` when
        a load carries no recorded maximum for the column.
        """
        gen = self.generation(target) if gen is None else gen
        if gen is None:
            return None
        best = None
        for b in self.loads(target, gen):
            stats = self._load_stats(target, b, gen)
            if stats is None or column not in stats.get("max", {}):
                raise LookupError(f"load {b} of {target} has no recorded maximum of {column}")
            value = stats["max"][column]
            if value is not None and (best is None or _ts_key(value) > _ts_key(best)):
                best = value
        return best

    def count_load(self, target: str, batch_no: int, gen: int | None = None) -> int:
        gen = self.generation(target) if gen is None else gen
        stats = self._load_stats(target, batch_no, gen)
        if stats is not None:
            return int(stats["rows"])
        path = f"{self._gen_path(target, gen)}/{LOAD_COLUMN}={batch_no}"
        return self.spark.read.parquet(path).count()
