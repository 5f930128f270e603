"""A vault fed by streams ends like one loaded from whole extracts, however deliveries are cut."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute_force import TABLE, replay
from rowsets import rows_of

from vaultline.jobs.common import stored
from vaultline.plans.loading import LoadStopped
from vaultline.plans.model import BY_NAME
from vaultline.sources.extracts import ExtractDir
from vaultline.streaming.loaders import LateSnapshotRows
from vaultline.streaming.vault import load_from_streams

NAMES = ["customer_hub", "customer_sat_history", "customer_esat_history", "phone_msat_history", "account_customer_link_esat_history"]
SOURCES = ["crm.customer", "crm.phone", "erp.account"]


class Delivery:
    """A folder that fills with files in pieces, and an extract log that lists what is complete."""

    def __init__(self, source_dir, folder):
        self.folder, self.rng, self.files = folder, random.Random(4), 0
        self.log = pq.read_table(f"{source_dir}/extract_log.parquet")
        self.tables = {s: pq.read_table(f"{source_dir}/{TABLE[s]}.parquet") for s in SOURCES}

    def rows(self, source, batch):
        """One snapshot's rows in random order."""
        table = self.tables[source]
        picked = [i for i, b in enumerate(table["batch_no"].to_pylist()) if b == batch]
        self.rng.shuffle(picked)
        return table.take(picked)

    def put(self, source, rows):
        self.files += 1
        pq.write_table(rows, f"{self.folder}/{TABLE[source]}-{self.files:03d}.parquet")

    def logged(self, upto):
        """List the snapshots up to a batch; a log is replaced as a whole."""
        keep = pa.array([b <= upto for b in self.log["batch_no"].to_pylist()])
        pq.write_table(self.log.filter(keep), f"{self.folder}/extract_log.parquet")


def test_pieces_and_stops_change_nothing(spark, small, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    delivery, extracts = Delivery(small, inbox), ExtractDir(spark, str(inbox))
    targets, root = tuple(BY_NAME[n] for n in NAMES), str(tmp_path / "work")
    waiting = {}
    for batch in range(1, 9):
        for source in SOURCES:
            rows = delivery.rows(source, batch)
            cut = delivery.rng.randrange(1, rows.num_rows)
            # The rest of the last snapshot shares a file with the first part of this one.
            delivery.put(source, pa.concat_tables([*waiting.pop(source, []), rows.slice(0, cut)]))
            waiting[source] = [rows.slice(cut)]
        delivery.logged(batch - 1)
        if batch in (3, 6):  # half a snapshot has arrived and is not logged
            with pytest.raises(LoadStopped):
                load_from_streams(extracts, root, targets, files_per_trigger=1, stop_after=3)
            vault, done = load_from_streams(extracts, root, targets, files_per_trigger=2)
            assert max(c.batch_no for c in done) == batch - 1
    for source, (rest,) in waiting.items():
        delivery.put(source, rest)
    delivery.logged(8)
    vault, _ = load_from_streams(extracts, root, targets)
    for name in NAMES:
        expected, columns = replay(small, name)
        assert Counter(rows_of(stored(vault, name).select(*columns))) == expected, name
    assert not any(c.applied for c in load_from_streams(extracts, root, targets)[1])
    delivery.put("crm.customer", delivery.rows("crm.customer", 8).slice(0, 1))
    with pytest.raises(LateSnapshotRows):
        load_from_streams(extracts, root, targets)
