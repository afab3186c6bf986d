"""starloom: dimensional models and keyed lookup tables built on Spark.

The package turns raw activity logs, song catalogs, event CSV files and travel
statistics into star schemas, keyed tables and data-quality reports.  Every
operator is a function from DataFrames to DataFrames written with the public
DataFrame API, so Catalyst plans and distributes the work.

Layout:
    functions/  column expressions (time parts, code texts, id parsing)
    operators/  reusable table operators (filters, joins, keyed writes,
                surrogate keys, quality checks, approximate profiles)
    sources/    readers and writers (JSON trees, CSV folders, Parquet,
                partitioned and versioned sinks, JDBC)
    plans/      the music and travel models, reports and end-to-end loads
    streaming/  Structured Streaming loads over arriving log files
"""

__all__ = ["session", "schemas"]
