"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file is an independent formulation of the query of the
same name over the raw tables, registered as views under their own names.
The test-suite runs them in DuckDB and compares the results with the Spark
jobs.  Shared common table expressions are spliced in by name.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("fundamentals_rows",)


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL for query ``name`` with shared pieces spliced in;
    ``{other_body}`` inserts the whole reference SQL of query ``other``."""
    text = _read(name)
    for other in available():
        marker = "{" + other + "_body}"
        if marker in text:
            text = text.replace(marker, reference_sql(other))
    for piece in SHARED:
        marker = "{" + piece + "}"
        if marker in text:
            body = "\n".join(
                line for line in _read(piece).splitlines() if not line.startswith("--")
            )
            text = text.replace(marker, body)
    return text


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in SHARED
    )
