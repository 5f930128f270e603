"""The whole vault kept current from extracts that arrive as streams.

Sources deliver snapshots in pieces: a snapshot may be cut into any files and
spread over micro-batches, while a deletion shows only in a whole one. So each
run has two steps. Every source's stream first lands what has arrived; then the
usual loader runs over the landed rows, target by target and batch by batch.

The extract log is the barrier between them. A source logs a snapshot once all
its files are delivered, and the log is read before anything lands, so a logged
snapshot is complete when the loader sees it. Rows of other snapshots have
landed too but stay out of sight until their snapshot is logged. Targets wait
for all their sources.

A run may be stopped anywhere: streams go on from their checkpoints without
landing a row twice, and committed loads are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vaultline.config import DEFAULT, VaultConfig
from vaultline.plans.loading import Vault, run
from vaultline.plans.model import TARGETS, Target
from vaultline.sources.extracts import EXTRACT_LOG_SCHEMA, BatchInfo, ExtractDir, batch_catalog, table_name
from vaultline.sources.store import Committed, VaultStore
from vaultline.streaming.loaders import LateSnapshotRows, extract_stream, run_to_end

#: Stored beside the targets: how many rows of each snapshot had landed when it was first loaded.
LEDGER = "landed_snapshots"


@dataclass(frozen=True)
class LandedExtracts(ExtractDir):
    """Extracts as landed by streams, showing only the snapshots in ``log``."""

    log: tuple[Row, ...] = ()

    def extract_log(self) -> DataFrame:
        return self.spark.createDataFrame(list(self.log), EXTRACT_LOG_SCHEMA)

    def extract(self, source_name: str, check: bool = True) -> DataFrame:
        logged = sorted({r["batch_no"] for r in self.log if r["source_name"] == source_name})
        return super().extract(source_name, check).filter(F.col("batch_no").isin(logged))


def _land(extracts: ExtractDir, sources: list[str], root: str, files_per_trigger: int | None) -> None:
    """Append everything that has arrived of each source to its landed table; the streams run side by side."""
    queries = []
    for source in sources:
        stream, name = extract_stream(extracts, source, files_per_trigger), table_name(source)
        queries.append(stream.writeStream.format("parquet").option("path", f"{root}/landed/{name}.parquet")
                       .option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start())
    for query in queries:
        run_to_end(query)


def _check_late_rows(store: VaultStore, landed: LandedExtracts, catalog: dict[tuple[int, str], BatchInfo]) -> None:
    """Note the size of snapshots that will be loaded now; fail if one noted before has grown since."""
    counts = {}
    for source in sorted({s for _, s in catalog}):
        for row in landed.extract(source, check=False).groupBy("batch_no").count().collect():
            counts[(row["batch_no"], source)] = row["count"]
    known = store.read(LEDGER)
    noted = {(r.batch_no, r.source_name): r.rows for r in known.collect()} if known is not None else {}
    grown = sorted(k for k, rows in noted.items() if counts.get(k, 0) != rows)
    if grown:
        batch_no, source = grown[0]
        raise LateSnapshotRows(f"{source}: snapshot {batch_no} was logged and loaded, and more rows arrived")
    new = [(b, s, n) for (b, s), n in counts.items() if (b, s) not in noted]
    if new:
        rows = store.spark.createDataFrame(new, "batch_no int, source_name string, rows long")
        store.append(LEDGER, max([0, *store.loads(LEDGER)]) + 1, rows.coalesce(1))


def load_from_streams(
    extracts: ExtractDir,
    root: str,
    targets: tuple[Target, ...] = TARGETS,
    config: VaultConfig = DEFAULT,
    files_per_trigger: int | None = None,
    stop_after: int | None = None,
) -> tuple[Vault, list[Committed]]:
    """Land what the sources have delivered since the last run and load every complete snapshot.

    ``root`` keeps the landed rows, the streams' checkpoints and the vault
    between runs. Returns the vault and its committed loads; a target whose
    sources are not all complete waits for a later run. ``LateSnapshotRows``
    means that a source logged a snapshot before it was complete.
    """
    spark = extracts.spark
    # Read before landing: what is listed now is in the streams already.
    logged = tuple(extracts.extract_log().collect())
    _land(extracts, sorted({s for t in targets for s in t.sources}), root, files_per_trigger)
    landed = LandedExtracts(spark, f"{root}/landed", logged)
    vault = Vault(VaultStore(spark, f"{root}/vault"), landed, targets, config)
    used = {s for t in targets for s in t.sources}
    _check_late_rows(vault.store, landed, {k: v for k, v in batch_catalog(landed).items() if k[1] in used})
    return vault, run(vault, stop_after=stop_after)

