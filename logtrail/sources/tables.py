"""Reading the input tables and saving results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtrail.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The session is pinned to UTC first, since every job interprets log times
    and dates in UTC.
    """
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_location(spark: SparkSession, name: str) -> str:
    """Default folder of a saved table: ``<warehouse>/<name>``."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def overwrite_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or wholly replace catalog table ``name`` with ``df`` and return the saved table.

    The table is stored at ``path`` (default ``<warehouse>/<name>``), so a
    later session whose catalog does not know the table replaces the same
    folder instead of refusing it. Parquet replacement is not atomic: readers
    running during the write may see a partial table. Catalog tables give no
    read order; ordering promises are made through the write
    (range-partitioned, sorted files).
    """
    spark = df.sparkSession
    location = path or table_location(spark, name)
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
