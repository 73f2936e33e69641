"""logtrail: service logs, reservation traces and agent conversations as Spark jobs.

The package turns JSON service logs into bronze tables and a customer lifecycle
timeline, reconstructs how reservations were delivered to their subscribers, and
renders, answers and evaluates tables of tool-calling conversations.

Layout:

* ``sources``   -- table readers, the bronze log schema, file ingestion.
* ``functions`` -- column expressions: extractors, JSON quoting, time parsing.
* ``operators`` -- DataFrame -> DataFrame transformations, one module per domain.
* ``streaming`` -- Structured Streaming jobs with checkpoints.
* ``plans``     -- ready-made jobs of ``(spark, data_dir)`` that read the tables
  from a folder of Parquet files and return a result DataFrame.
"""

__version__ = "0.1.0"
