"""DuckDB statements that state what a report returns, kept beside the report code.

Each ``<name>.sql`` file computes the report ``<name>`` directly over the raw
tables (registered as views under their table names).  The flow reports that
pair items within orders are written there with the literal self-join, so they
check the count-based Spark plans independently.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("vitrine.plans", "vitrine.sources")


def reference_sql(name: str) -> str:
    """The reference statement for report ``name``; KeyError when it has none."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all reports with a reference statement."""
    names = []
    for package in _PACKAGES:
        names += [p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
