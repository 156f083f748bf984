"""Reference SQL (DuckDB dialect) stating what each query returns.

``typed_tables.sql`` defines the typed tables, the listing history and the
area lookup as common table expressions; each ``<query>.sql`` holds the rest
of one query (extra expressions, then the final ``SELECT``). The reference
reports use the plain joins as written, so comparing a Spark job with its SQL
also checks the weighted (eager-aggregation) plans. The SQL reads the input
tables by their names (``listing_scrapes``, ``lga_codes`` and so on).
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "typed_tables.sql"


def _read(file_name: str) -> str:
    return resources.files(__name__).joinpath(file_name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[: -len(".sql")] for p in resources.files(__name__).iterdir()]
    return sorted(n for n in names if n + ".sql" != _PRELUDE and not n.startswith("_"))


def with_typed_tables(body: str) -> str:
    """``body`` (extra expressions and a final ``SELECT``) after the typed tables."""
    return f"WITH\n{_read(_PRELUDE)}{body}"


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    return with_typed_tables(_read(name + ".sql"))
