"""What each target load costs, kept from run to run to watch cost grow with history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.loading import Vault, in_parallel
from vaultline.sources.store import Committed

#: The ledger's name in the vault's store.
LEDGER = "load_metrics"


def record_loads(vault: Vault, loads: Iterable[Committed]) -> DataFrame:
    """Add the loads that a run committed to the ledger, and return all of it.

    Per target and batch: ``rows_read`` (delivered rows of the target's
    sources, repeats included), ``rows_stored`` (held before the load),
    ``rows_appended`` and ``load_seconds``. Rows are counted once per source
    and batch; stored rows come from the statistics of each load.
    """
    store, new = vault.store, [c for c in loads if c.applied]
    if new:
        targets = {t.name: t for t in vault.targets}
        batches = sorted({c.batch_no for c in new})
        sources = sorted({s for c in new for s in targets[c.target].sources})

        def count(source: str) -> dict[int, int]:
            rows = vault.extracts.extract(source, check=False).where(F.col("batch_no").isin(batches))
            return {r["batch_no"]: r["count"] for r in rows.groupBy("batch_no").count().collect()}

        read = dict(zip(sources, in_parallel([(lambda s=s: count(s)) for s in sources], vault.parallelism), strict=True))
        rows = []
        for name in sorted({c.target for c in new}):
            own, stored = {c.batch_no: c for c in new if c.target == name}, 0
            for load in store.loads(name):
                if c := own.get(load):
                    delivered = sum(read[s].get(load, 0) for s in targets[name].sources)
                    rows.append((name, load, delivered, stored, c.rows, c.seconds))
                stored += own[load].rows if load in own else store.count_load(name, load)
        ledger = vault.spark.createDataFrame(
            rows, "target string, batch_no int, rows_read long, rows_stored long, rows_appended long, load_seconds double")
        store.append(LEDGER, max([0, *store.loads(LEDGER)]) + 1, ledger.coalesce(1))
    return store.read(LEDGER)
