"""DuckDB statements that state what some queries return, used to check the Spark jobs.

Each ``.sql`` file is named for what it computes. Mart statements start
from ``snapshot_facts.sql`` (the newest snapshot and its facts), report
statements from ``all_snapshot_facts.sql`` (every snapshot and its facts),
page statements from ``all_snapshot_marts.sql`` (the marts of every snapshot).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SNAPSHOT_PREFIX = "snapshot_facts"
ALL_SNAPSHOTS_PREFIX = "all_snapshot_facts"
ALL_MARTS_PREFIX = "all_snapshot_marts"


def reference_sql(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    if name.endswith("_mart"):
        return (HERE / f"{SNAPSHOT_PREFIX}.sql").read_text() + body
    if name.endswith("_report"):
        return (HERE / f"{ALL_SNAPSHOTS_PREFIX}.sql").read_text() + body
    if name.endswith("_page"):
        prefix = (HERE / f"{ALL_MARTS_PREFIX}.sql").read_text().rstrip()
        return prefix + ("\n" if body.lstrip().startswith(",") else "\n") + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in (SNAPSHOT_PREFIX, ALL_SNAPSHOTS_PREFIX, ALL_MARTS_PREFIX))
