"""tablekit: DataFrame functions for profiling, cleaning, numeric features and
sales reporting on Spark.

Every operator takes and returns a lazy ``DataFrame`` (or a ``Column``), so the
pieces compose with ``DataFrame.transform`` and Catalyst sees one plan. Fitted
statistics (quantiles, fences, deviations, histogram edges) are computed by
distributed aggregates and brought back into the plan as scalar subqueries,
never collected to the driver.

Modules:

- ``tablekit.sources``   reading and writing tables (Parquet, CSV, literal rows)
- ``tablekit.functions`` column expressions (dates, money, ratios, cut points)
- ``tablekit.operators`` relational, profiling, distribution, feature and UDF operators
- ``tablekit.plans``     the hero-sheet and invoice-line jobs built from them
- ``tablekit.streaming`` streaming ingest, running daily sales and batch merges
"""

__version__ = "0.1.0"
