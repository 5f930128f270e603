"""Keep vault targets current from extracts read as streams.

Each stream ends in ``foreachBatch``: a micro-batch is staged and handed to
the same loader a batch load uses, and the rows to append are committed to
the target's store. Every committed load records which micro-batch it came
from (the query's checkpoint and the batch id), so a micro-batch
replayed after a restart finds its load already committed and appends
nothing twice, while a new stream over the same target keeps numbering its
loads after the stored ones.

* Hubs and links take any micro-batch: the earliest staged row per key in
  the micro-batch is stored once, if the key is new. A key's
  ``last_updated`` therefore depends on where micro-batches are cut, but it
  is never later than the key's first delivery.
* Satellites compare whole snapshots with stored state, and an effectivity load
  reads any key missing from the stage as deleted. Micro-batches may cut a
  snapshot anywhere, so their rows are first landed on shared storage. When the
  stream has delivered all there is, each snapshot (``batch_no``) is loaded as a
  whole, in order, as load number ``batch_no``. Rows that arrive for a snapshot
  loaded before raise ``LateSnapshotRows``. Landed snapshots wait until the
  extract log lists them, and effectivity loads skip those it marks as partial.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.config import DEFAULT, VaultConfig
from vaultline.operators.clock import timestamp_literal
from vaultline.plans.loading import known_mark, tables_changed
from vaultline.plans.model import Target, rows_to_append, stage_for
from vaultline.sources.extracts import BatchInfo, ExtractDir, declared_schema, table_name
from vaultline.sources.store import VaultStore

_LOG = logging.getLogger(__name__)


class LateSnapshotRows(RuntimeError):
    """Rows arrived for a snapshot that is already loaded."""


def extract_stream(extracts: ExtractDir, source_name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A source's delivered files as a stream, read with the declared schema.

    The source is a folder of part files, or files named after it beside the
    other extracts (``name.parquet``, ``name-<anything>.parquet``).
    """
    name, reader = table_name(source_name), extracts.spark.readStream.schema(declared_schema(source_name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = extracts.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(extracts.table_path(name))
    files = path.getFileSystem(extracts.spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(extracts.table_path(name))
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(extracts.path)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def keep_keys_current(
    store: VaultStore,
    target: Target,
    streams: Sequence[DataFrame],
    checkpoint: str,
    available_now: bool = True,
    config: VaultConfig = DEFAULT,
) -> StreamingQuery:
    """Append new hub or link keys from every micro-batch of the (unioned) source streams.

    The streams must share the columns the target stages: its business keys,
    ``load_ts`` and ``src_system``.
    """
    needed = sorted({f for fields in target.hash_keys.values() for f in fields} | {"load_ts", "src_system"})
    union = None
    for s in streams:
        part = s.select(*needed)
        union = part if union is None else union.unionByName(part)

    def handler(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        if store.has_tag(target.name, tag):
            return
        loads = store.loads(target.name)
        number = (max(loads) if loads else 0) + 1
        existing = store.read(target.name)
        stage = stage_for(target, batch, config)
        delta = rows_to_append(target, [stage], existing, timestamp_literal("1900-01-01 00:00:00"), config)
        store.append(target.name, number, delta, max_columns=[config.ldts], tag=tag)
        tables_changed(store)

    return _start(union, handler, checkpoint, available_now)


def load_streamed_snapshots(
    store: VaultStore,
    target: Target,
    stream: DataFrame,
    clock_of_batch: Callable[[int], str],
    checkpoint: str,
    logged: Mapping[int, BatchInfo] | None = None,
    config: VaultConfig = DEFAULT,
) -> list[int]:
    """Land everything a stream has, then load each new snapshot whole; returns their numbers.

    ``clock_of_batch`` gives the run clock that dates a snapshot's deletions. A
    run that stopped half-way goes on from its checkpoint; no row lands twice.

    ``logged`` is what the extract log says of each snapshot of the source, read
    before this call, so that all files of a listed snapshot land here. The
    target waits before a snapshot that is not listed or has not landed. Targets
    that read missing keys as deleted skip partial snapshots, for good once a
    later one is loaded. Without ``logged``, the caller vouches that the stream
    holds whole snapshots only.
    """
    landing = f"{checkpoint}-landed"
    run_to_end(stream.writeStream.format("parquet").option("path", landing).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    landed = store.spark.read.schema(stream.schema).parquet(landing)
    loaded, done = set(store.loads(target.name)), []
    counts = {r["batch_no"]: r["count"] for r in landed.groupBy("batch_no").count().orderBy("batch_no").collect()}
    for batch_no in counts if logged is None else sorted({*counts, *logged}):
        tag = f"{checkpoint}#{counts.get(batch_no, 0)} rows"
        if batch_no in loaded:
            if store.load_tag(target.name, batch_no) != tag:
                raise LateSnapshotRows(f"{target.name}: more rows arrived for snapshot {batch_no}, which is loaded")
            continue
        if logged is not None:
            known = logged.get(batch_no)
            if target.reads_snapshots and (batch_no < max(loaded, default=batch_no) or known and not known.complete):
                continue
            if known is None or batch_no not in counts:
                _LOG.warning("%s waits for snapshot %s to be %s", target.name, batch_no, "delivered" if known else "logged")
                break
        stage = stage_for(target, landed.filter(F.col("batch_no") == batch_no), config)
        existing = store.read(target.name)
        mark = known_mark(store, target, existing, config)
        delta = rows_to_append(target, [stage], existing, timestamp_literal(clock_of_batch(batch_no)), config, batch_no, mark)
        store.append(target.name, batch_no, delta, max_columns=[config.ldts], tag=tag)
        done.append(batch_no)
    if done:
        tables_changed(store)
    return done


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait until an available-now query has processed everything, and surface its failure.

    With a limit, a query that runs longer is stopped and ``TimeoutError`` raised.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish within {timeout_seconds} s")
