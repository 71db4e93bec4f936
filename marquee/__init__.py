"""marquee: box-office analytics for a chain of cinemas, written as Spark DataFrame jobs.

Layers:

* ``marquee.sources``   typed loading of the ticketing tables, ingest jobs and sinks.
* ``marquee.functions`` shared column expressions (search, week numbers, prices, ...).
* ``marquee.operators`` DataFrame -> DataFrame jobs: views, reports, audits and bulk changes.
* ``marquee.plans``     ready-made jobs taking ``(spark, data_dir)``; they fix the report
                        parameters and read the tables from a folder of Parquet files.
* ``marquee.streaming`` Structured Streaming jobs over the scan log, bookings and commands.
"""

__version__ = "0.1.0"
