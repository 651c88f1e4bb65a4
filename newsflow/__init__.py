"""newsflow: company-news sentiment analytics on Apache Spark.

The package turns fetched articles into news messages, classifies headlines
with a Spark ML pipeline (in batch or with Structured Streaming), scores forum
comments against a lexicon table, and computes per-symbol KPIs, time series,
top lists and alerts from the scored news table.

Layout:

* ``functions``  - ``Column -> Column`` helpers (time parsing, text cleaning, JSON).
* ``sources``    - readers and writers for the tables the jobs exchange.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - batch jobs of ``(spark, data_dir)`` composed from operators.
* ``streaming``  - Structured Streaming jobs and sinks.
"""

__version__ = "0.1.0"
