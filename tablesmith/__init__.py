"""tablesmith: a PySpark engine that turns a flat customer-marketing extract into warehouse tables.

The package enriches the raw extract with reproducible codes, keys and dates, splits it into linked
entity tables, writes and reloads them, and runs the marketing analytics built on the landed activity
tables (purchases, visits, campaign contacts, complaints and the customer change feed).

Layout:

* ``functions``  Column -> Column building blocks (parsing, codes, draws, normalisers, UDF wrappers).
* ``operators``  DataFrame -> DataFrame building blocks (numbering, ranking, ordered scans, profiling).
* ``sources``    Readers and writers (landed Parquet tables, CSV tables, raw CSV lines).
* ``plans``      The jobs: each public job takes ``(spark, folder)`` and returns a DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
