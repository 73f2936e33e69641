"""Operational analytics over the bronze log tables and the raw log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.functions.text import is_blank, iso_timestamp, json_object, micros_between, whole_ms_between

ERROR_LEVEL = 50
LATE_AFTER_SECONDS = 3600


def tag_services(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Union several bronze tables, keeping ``columns`` and adding ``service`` (the dict key)."""
    parts = [df.select(F.lit(name).alias("service"), *columns) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(logs: DataFrame) -> DataFrame:
    """Per service and UTC day of event time: rows, rows over an hour late, greatest lag."""
    lag_us = micros_between(F.col("time"), F.col("processed_date"))
    df = logs.filter(F.col("time").isNotNull()).select(
        "service", F.to_date("time").alias("day"), lag_us.alias("lag_us")
    )
    return df.groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_us") > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def file_summary(logs: DataFrame) -> DataFrame:
    """Per service and source file: records, null times, event-time span and ingest span."""
    return logs.groupBy("service", "record_file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("time").isNull()).alias("n_null_time"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.min("processed_date").alias("first_processed"),
        F.max("processed_date").alias("last_processed"),
    )


def message_template(msg: Column) -> Column:
    """The message with every white-space separated piece holding a digit masked as ``<*>``."""
    pieces = F.filter(F.split(msg, r"\s+"), lambda p: p != "")
    masked = F.transform(pieces, lambda p: F.when(p.rlike("[0-9]"), F.lit("<*>")).otherwise(p))
    return F.array_join(masked, " ")


def message_templates(logs: DataFrame) -> DataFrame:
    """Per service and template: rows and the least example message."""
    df = logs.filter(F.col("msg").isNotNull()).select("service", "msg", message_template(F.col("msg")).alias("template"))
    return df.groupBy("service", "template").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("msg").alias("example")
    )


def trace_summary(logs: DataFrame) -> DataFrame:
    """Per trace token: rows, services touched, time span and error rows."""
    df = logs.filter(F.col("trace_token").isNotNull())
    out = df.groupBy("trace_token").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("service")).alias("services"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_if(F.col("level") >= ERROR_LEVEL).alias("n_errors"),
    )
    return out.select(
        "trace_token", "n_rows", "services", "first_time", "last_time",
        whole_ms_between(F.col("first_time"), F.col("last_time")).alias("duration_ms"),
        "n_errors",
    )


def distinct_properties_daily(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per service and UTC day: rows and an HyperLogLog++ estimate of distinct ``spid``.

    The sketch merges across partitions, so the estimate costs one pass and a
    few kilobytes per group however many properties there are.
    """
    df = logs.filter(F.col("time").isNotNull() & F.col("spid").isNotNull())
    return df.groupBy("service", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("spid", rsd).cast("long").alias("approx_properties"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line values held by two or more rows: first copy, copies and files.

    One scan and one shuffle; copies of a line are merged before the shuffle, so a
    line that fills many files reaches its task as one row from each of them.
    """
    v = F.col("value")
    agg = lines.filter(~is_blank(v)).groupBy("value").agg(
        F.min(F.struct("file_path", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.sort_array(F.collect_set("file_path")).alias("files"),
    )
    return agg.filter(F.col("n_copies") >= 2).select(
        F.col("first.file_path").alias("file_path"),
        F.col("first.line_no").alias("line_no"),
        "n_copies",
        "files",
    )


# ISO-8601 date-time text: date, T or blank, time with optional fraction, optional zone.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def line_problems(lines: DataFrame) -> DataFrame:
    """Classify each non-blank raw line: the first failing check, or null if it passes.

    Checks in order: ``not_json`` (not one JSON object), ``no_time`` (missing or
    null time), ``bad_time`` (time not ISO-8601 date-time text; a missing zone
    is allowed), ``no_msg`` (missing or null msg).
    """
    value = F.col("value")
    time_text = F.get_json_object(value, "$.time")
    readable = time_text.rlike(ISO_DATETIME_PATTERN) & iso_timestamp(time_text).isNotNull()
    reason = (
        F.when(json_object(value).isNull(), "not_json")
        .when(time_text.isNull(), "no_time")
        .when(~readable, "bad_time")
        .when(F.get_json_object(value, "$.msg").isNull(), "no_msg")
    )
    return lines.filter(~is_blank(value)).withColumn("reason", reason)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines a bronze table would hold as broken rows, with the reason."""
    return line_problems(lines).filter(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def valid_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines that pass every check, to be passed on to ingestion."""
    return line_problems(lines).filter(F.col("reason").isNull()).drop("reason")


def each_record_once(logs: DataFrame, fields: list[str]) -> DataFrame:
    """Each log record of a service once, with the number and the first arrival of its copies.

    Copies are equal in all ``fields``, nulls included. A fingerprint leads the grouping key, so
    that sorting seldom has to compare the long texts behind it; the fields confirm it.
    """
    arrival = F.min(F.struct("processed_date", "record_file_path")).alias("first")
    grouped = logs.groupBy(F.xxhash64(*fields).alias("fingerprint"), "service", *fields).agg(arrival, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        "service", *fields, F.col("first.record_file_path").alias("record_file_path"),
        F.col("first.processed_date").alias("processed_date"), "n_copies",
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Known errors: rows with a stack trace, by service, error and first stack frame.

    ``error`` is the template of the trace's first line with text, ``frame`` the first line that
    starts with ``at``, with numbers masked (null if there is none). Rows are first reduced per
    property, so a frequent error costs one row for each task and property.
    """
    err = F.col("err")
    trim = r"^\s+|\s+$"
    frame = F.regexp_replace(F.regexp_extract(err, r"(?:^|\n)[^\S\n]*(at [^\n]*)", 1), trim, "")
    image = F.col("kubernetes_container_image")
    rows = logs.filter(err.rlike(r"\S")).select(
        "service",
        message_template(F.regexp_extract(err, r"^\s*([^\n]*)", 1)).alias("error"),
        F.when(frame != "", F.regexp_replace(frame, "[0-9]+", "#")).alias("frame"),
        F.nullif("spid", F.lit("")).alias("spid"),
        "time",
        F.when(F.col("time").isNotNull() & image.isNotNull(), F.struct("time", image.alias("image"))).alias("seen"),
    )
    key = ["service", "error", "frame"]
    per_property = rows.groupBy(*key, "spid").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"), F.min("seen").alias("seen")
    )
    return per_property.groupBy(*key).agg(
        F.sum("n").alias("n_rows"), F.count("spid").alias("n_properties"), F.min("first").alias("first_time"),
        F.max("last").alias("last_time"), F.min("seen").getField("image").alias("first_image"),
    )


# A whole access line, with or without the response time; a path segment that names one object.
_REQUEST = r"^([A-Z]+) (/\S*) ([0-9]{3})(?: ([0-9]+(?:\.[0-9]+)?))?\z"
_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
_ID_SEGMENT = r"(?<=/)(?=[^/]*[0-9])[0-9a-fA-F-]+(?=/|\z)"


def endpoint_health(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Requests, failures and response times per service, day and endpoint, from access lines.

    Response times are percentiles by rank, exact below 100 values; above, ranks are off by at
    most one part in ``accuracy``, and each group keeps a sketch instead of its values.
    """
    msg = F.col("msg")
    text = F.coalesce("response_time", F.nullif(F.regexp_extract(msg, _REQUEST, 4), F.lit("")))
    status = F.regexp_extract(msg, _REQUEST, 3).cast("int")
    rows = logs.filter(F.col("time").isNotNull() & msg.rlike(_REQUEST)).select(
        "service",
        F.to_date("time").alias("day"),
        F.concat_ws(" ", F.regexp_extract(msg, _REQUEST, 1), F.regexp_replace(F.regexp_extract(msg, _REQUEST, 2), _ID_SEGMENT, "{id}")).alias("endpoint"),
        status.alias("status"),
        F.when(text.rlike(_NUMBER), text.try_cast("double")).alias("ms"),
    )
    found = rows.groupBy("service", "day", "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status").between(400, 499)).alias("n_client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("n_server_errors"),
        F.percentile_approx("ms", [0.5, 0.95], accuracy).alias("p"),
    )
    return found.select("service", "day", "endpoint", "n_requests", "n_client_errors", "n_server_errors",
                        F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p95_ms"))
