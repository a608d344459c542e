"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each file is a standalone query over views named ``responses``,
``country_clusters`` and ``country_indices``; the tests run it next to the Spark
query and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
