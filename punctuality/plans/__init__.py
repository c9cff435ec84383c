"""End-to-end reports built from the operators.

``sql/<report>.sql`` states in DuckDB SQL what a report returns with its
default parameters, over views named after the star's tables. The tests run
each statement next to the Spark report and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(report: str) -> str:
    """The SQL statement of a report, as text."""
    return resources.files(__package__).joinpath("sql", f"{report}.sql").read_text()


def reports_with_sql() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
