"""tickvault: market-data and change-stream processing on Apache Spark.

The package turns landed exchange responses into typed feed tables,
computes market summaries (candlesticks, tickers, book depth) from trades
and book snapshots, decodes change-data-capture envelopes into keyed
serving tables, and keeps a relational mirror in sync. Every operator is a
function from DataFrame to DataFrame built on the DataFrame API; I/O lives
in ``sources`` and ``streaming`` only.

Sub-packages:

* ``functions``: column expressions shared by the operators.
* ``sources``: table loading, request planning, the HTTP fetch job, sinks.
* ``operators``: the batch operators.
* ``plans``: one job per named query, taking ``(spark, tables_dir)``.
* ``streaming``: Structured Streaming jobs and their replay-safe sinks.
"""

__version__ = "0.1.0"
