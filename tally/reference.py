"""Reference statements: DuckDB SQL stating what a query returns.

A query with an exact answer ships ``NAME.sql`` beside the module that
computes it.  The statements read the same tables, registered as DuckDB
views under their names, and serve as independent checks of the Spark
plans in the test suite.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tally.plans", "tally.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[: -len(".sql")], entry


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    for found, entry in _files():
        if found == name:
            return entry.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference statement."""
    return sorted(name for name, _ in _files())
