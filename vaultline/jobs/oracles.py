"""Reference SQL (DuckDB dialect) for the jobs whose result a single query can state.

Each ``.sql`` file in ``sql/`` is named after the job it checks and reads
the source tables under their own names. The tests compare every job with
its SQL; jobs that replay loads in order have no single-query statement and
are checked against brute-force replays instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES: dict[str, str] = load_oracles()
