"""Continuous windowed log volume over the bronze tables read as streams.

No watermark is set: every row counts however late it arrives, so the state
holds one row per (service, window, level) -- bounded by the time range, not
by the data volume. Results are maintained in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators.logs import ERROR_LEVEL
from logtrail.streaming.common import complete_stream, read_table_stream


def tagged_streams(spark: SparkSession, tables: dict[str, str], columns: list[str]) -> DataFrame:
    """The bronze tables at ``tables[service]`` as one stream with a ``service`` column."""
    parts = [read_table_stream(spark, path).select(F.lit(svc).alias("service"), *columns)
             for svc, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def level_windows(logs: DataFrame) -> DataFrame:
    """Rows per service, UTC hour and level (null level is its own group)."""
    return logs.filter(F.col("time").isNotNull()).groupBy(
        "service", F.window("time", "1 hour").alias("w"), "level"
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def error_windows(logs: DataFrame) -> DataFrame:
    """Error rows and all rows per service in 15-minute windows sliding by 5 minutes."""
    return logs.filter(F.col("time").isNotNull()).groupBy(
        "service", F.window("time", "15 minutes", "5 minutes").alias("w")
    ).agg(
        F.count_if(F.col("level") >= ERROR_LEVEL).alias("n_errors"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def run_level_windows(spark: SparkSession, tables: dict[str, str], out: str, checkpoint: str) -> DataFrame:
    """Run (or resume) the hourly level counts; returns the current result."""
    complete_stream(level_windows(tagged_streams(spark, tables, ["time", "level"])), out, checkpoint)
    r = spark.read.parquet(out)
    return r.select("service", F.col("w.start").alias("window_start"), "level", "n_rows")


def run_error_windows(spark: SparkSession, tables: dict[str, str], out: str, checkpoint: str) -> DataFrame:
    """Run (or resume) the sliding error windows; returns windows holding an error."""
    complete_stream(error_windows(tagged_streams(spark, tables, ["time", "level"])), out, checkpoint)
    r = spark.read.parquet(out).filter(F.col("n_errors") > 0)
    return r.select(
        "service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_errors", "n_rows"
    )
