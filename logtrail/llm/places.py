"""Telling the rows of a table apart, read after read.

Row numbers that Spark gives while it reads depend on how it splits the files, which
changes with the cores at hand. Where a row stands in its file never does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE = ("file", "line")


def place() -> list[Column]:
    """The columns file and line (long), which together name one row of a table that is read from Parquet files."""
    return [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line")]
