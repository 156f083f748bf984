"""staylens: short-stay rental listings and census analytics on Spark.

The library turns delivered listing scrapes and area (LGA) census files into
typed tables, a versioned listing history, monthly marts and revenue reports.
Every step is a DataFrame transformation; only the loaders and the warehouse
module write data.

Layout:

- ``functions``: Column expressions (text parsing, measures, money text).
- ``operators``: reusable DataFrame operators (typed facts, listing history,
  as-of attachment, area attribution, ranking, size-checked broadcast).
- ``sources``: table readers and the CSV landing-folder loaders.
- ``plans``: the reports, marts, data-quality views and warehouse refresh.
- ``streaming``: Structured Streaming ingest and mart maintenance.
- ``jobs``: one function per query taking ``(spark, tables_dir)``.
- ``sql``: DuckDB SQL stating what each query returns, used by the tests.

``python -m staylens`` runs the scheduled load or any job from the command line.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
