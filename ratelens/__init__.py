"""ratelens: rating and review analytics expressed as Spark DataFrame plans.

The package is organised by role:

* ``functions``  - column expressions (parsing, text, bands, years, number formats)
* ``operators``  - reusable DataFrame operators (totals, top-k, joins, line numbering)
* ``sources``    - readers and writers (landed text lines, typed tables, TSV, reports)
* ``plans``      - the analyses themselves, each a function of DataFrames
* ``streaming``  - Structured Streaming versions of the ingest and running aggregates
* ``jobs``       - runnable jobs of ``(spark, tables_dir)`` that load tables and run a plan
"""

__version__ = "0.1.0"
