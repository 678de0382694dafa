"""tickerforge: equity-research data jobs on Apache Spark.

The package keeps a security master, validates and merges daily bars and
financial statements, derives log returns and fundamental ratios, screens
stocks on momentum and growth, computes relative-rotation metrics and turns
brokerage exports and order plans into clean tables.

Layout:

* ``sources``   readers of stored tables and landed vendor files, and writers
* ``functions`` column-expression helpers (ticker rules, parsing, formatting)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``plans``     query-level jobs taking ``(spark, data_dir)``
* ``streaming`` the Structured Streaming price ingest
"""

__version__ = "0.1.0"
