"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``<query>.sql`` file is a self-contained statement over the feed tables registered as
views under their own names. Tests run it and compare the rows with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
