"""Trading performance by market-sentiment regime, as Spark DataFrame jobs.

The library joins a perpetual-futures fill log to a daily fear/greed index and
returns DataFrames of profit-and-loss statistics, trader profiles and cohorts,
positioning, time patterns, strategy comparisons and significance tests.
Every analysis is a lazy function from DataFrames to a DataFrame built from
Spark's own operators, so the same code runs on a laptop or a cluster.

Layout:

* ``sources``   readers for the raw tables and the result sinks
* ``functions`` column expressions (time parsing, flags, p-values)
* ``operators`` reusable relational building blocks (domain completion,
  exact quantiles, correlation, box statistics, as-of join, ...)
* ``plans``     the analyses themselves, grouped by subject
* ``streaming`` Structured Streaming versions of the incremental jobs
* ``jobs``      one ``(spark, data_dir)`` entry point per analysis
"""

__version__ = "0.1.0"
