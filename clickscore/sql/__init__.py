"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``<job>.sql`` file reads the raw tables as views named ``train_agg``,
``test_agg``, ``train_log``, ``test_log``, ``train_flg`` and
``submit_sample``. ``common.sql`` holds the shared definitions (parsed log
in arrival order, the spine, de-duplicated profiles) and is prepended.
The tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def statement(name: str) -> str:
    """The full statement for job ``name``: the shared definitions, then its own query."""
    common = (_HERE / "common.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"{common.rstrip()}\n{body}"
