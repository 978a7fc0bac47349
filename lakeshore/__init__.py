"""lakeshore: file intake to reporting tables on Spark.

The package lands uploaded files in an append-only log, tracks bucket
listings, parses staged CSV files, cleans HR rows with a declarative recipe,
loads them into Parquet or JDBC tables and answers report queries over them.
Everything is expressed with the DataFrame, Spark SQL and Structured
Streaming APIs so that Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  column expressions (strict number parsing, trimming, UTC days)
* ``sources``    readers: Parquet tables, CSV files, binary objects, landed CSV
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, ingest, merge)
* ``sinks``      writers: CSV exports, warehouse tables, JDBC, object files
* ``plans``      the named jobs and reports, each ``job(spark, tables_dir)``
* ``streaming``  restartable Structured Streaming jobs over the landing log
* ``llm``        text operators for language-model corpora (optional)
"""

__version__ = "0.1.0"
