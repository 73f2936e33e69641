"""What log lines hold that the declared log schema drops or cannot read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from logtrail.functions.text import iso_timestamp, json_object
from logtrail.session import checkpoint_root, session_conf, use_utc
from logtrail.sources.ingest import LOG_SCHEMA
from logtrail.sources.logs import BRONZE_SERVICES, path_in_service, path_of_integration

# Ingestion takes the last value of a repeated key, at every depth.
_LAST_VALUE_WINS = {"spark.sql.variant.allowDuplicateKeys": "true", "spark.sql.mapKeyDedupPolicy": "LAST_WIN"}


def _kind(type_name: Column) -> Column:
    """The JSON kind of a variant with this type."""
    return (
        F.when(type_name == "VOID", "null").when(type_name == "STRING", "string").when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("ARRAY"), "array").when(type_name.startswith("OBJECT"), "object").otherwise("number")
    )


def _is_lost(field: Column, value: Column, type_name: Column) -> Column:
    """Whether ingestion drops this value of a field or turns it into null."""
    names = {t: [f.name for f in LOG_SCHEMA if isinstance(f.dataType, t)] for t in (StringType, LongType, TimestampType)}
    time = F.when(type_name == "STRING", iso_timestamp(F.try_variant_get(value, "$", "string")))
    return (type_name != "VOID") & (
        F.when(field.isin(names[StringType]), False)
        .when(field.isin(names[LongType]), type_name != "BIGINT")
        .when(field.isin(names[TimestampType]), time.isNull())
        .otherwise(True)
    )


def _service(path: Column) -> Column:
    """The service whose ingestion selects a file, null if none does."""
    found = F.when(path_of_integration(path), "integration")
    for service in BRONZE_SERVICES:
        found = found.when(path_in_service(path, service), service)
    return found


def schema_gaps(lines: DataFrame) -> DataFrame:
    """Every field that services log, and how many lines lose its value in a bronze table.

    ``lines`` has file_path (relative, starting with the log root) and value. Lines that aren't
    exactly one JSON object, and files that no service ingests, are left out; lines shipped again
    count again. Returns for each service and field: declared (whether the log schema has it),
    json_types (kinds of its values), n_lines, n_lost (lines whose value isn't null but is missing
    or null after ingestion), and first_lost and last_lost, by the day folders of those lines.

    Lines are reduced where they are read, so only one row for each task and field is shuffled.
    The result is computed at once and kept in the checkpoint folder.
    """
    spark = lines.sparkSession
    use_utc(spark)
    checkpoint_root(spark)
    path, text = F.col("file_path"), json_object(F.col("value"))
    folders = F.split(path, "/")
    day = F.concat_ws("-", *(F.get(folders, F.lit(i)) for i in (2, 3, 4))).try_cast("date")
    with session_conf(spark, _LAST_VALUE_WINS):
        read = lines.select(_service(path).alias("service"), day.alias("day"), text.alias("text")).filter("service is not null and text is not null")
        fields = F.map_from_entries(F.map_entries(F.from_json("text", "map<string,variant>")))
        read = read.select("service", "day", F.explode(fields).alias("field", "value")).withColumn("type", F.schema_of_variant("value"))
        read = read.select("service", "day", "field", _kind(F.col("type")).alias("kind"), _is_lost(F.col("field"), F.col("value"), F.col("type")).alias("lost"))
        return read.groupBy("service", "field").agg(
            F.first(F.col("field").isin(LOG_SCHEMA.names)).alias("declared"),
            F.sort_array(F.collect_set("kind")).alias("json_types"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("lost").alias("n_lost"),
            F.min(F.when(F.col("lost"), F.col("day"))).alias("first_lost"),
            F.max(F.when(F.col("lost"), F.col("day"))).alias("last_lost"),
        ).checkpoint()
