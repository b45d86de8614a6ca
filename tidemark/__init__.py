"""tidemark: interest-rate risk and scenario analytics as Spark DataFrame jobs.

The package turns raw risk feeds (rate exposures, shock scenarios, par curves,
sensitivity submissions, star-schema dimensions) into hedge-ineffectiveness
percentiles, a daily economic-capital forecast and a published fact table.

Layout:

* ``functions`` -- column expressions (text cleaning, dates, scenario labels, splines).
* ``sources``   -- table access, newest-load snapshots and audited sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- the jobs composed from them, each callable as ``job(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
