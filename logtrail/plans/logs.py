"""Operational jobs over the bronze log tables and the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators import logs as ops
from logtrail.sources.ingest import BRONZE_COLUMNS, lines_to_bronze
from logtrail.sources.logs import path_in_service
from logtrail.sources.schema_gaps import schema_gaps
from logtrail.sources.tables import overwrite_table, read_table

# Bronze tables by service.
BRONZE_TABLES = {
    "provisioning": "provisioning_logs",
    "billing": "billing_logs",
    "checklist": "checklist_logs",
}


def bronze(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The three bronze tables as one DataFrame with a ``service`` column."""
    tables = {svc: read_table(spark, data_dir, name) for svc, name in BRONZE_TABLES.items()}
    return ops.tag_services(tables, columns)


def late_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records reach the bronze tables, per service and day."""
    return ops.late_arrivals(bronze(spark, data_dir, ["time", "processed_date"]))


def ingested_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and time spans per source file of the bronze tables."""
    return ops.file_summary(bronze(spark, data_dir, ["record_file_path", "time", "processed_date"]))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message templates per service with counts and an example."""
    return ops.message_templates(bronze(spark, data_dir, ["msg"]))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request's span across services, per trace token."""
    return ops.trace_summary(bronze(spark, data_dir, ["trace_token", "time", "level"]))


def distinct_properties_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active properties per service and day."""
    return ops.distinct_properties_daily(bronze(spark, data_dir, ["time", "spid"]))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines shipped more than once."""
    return ops.duplicate_lines(read_table(spark, data_dir, "log_lines"))


def bronze_schema_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in each service's log files that its bronze table drops or cannot hold, and since when."""
    return schema_gaps(read_table(spark, data_dir, "log_lines"))


CLEAN_TABLE = "clean_service_logs"


def clean_service_logs(spark: SparkSession, data_dir: str, table: str = CLEAN_TABLE) -> DataFrame:
    """The log table that analyses start from: each record once, however often it was shipped; saved as ``table``."""
    fields = [c for c in BRONZE_COLUMNS if c not in ("record_file_path", "processed_date")]
    return overwrite_table(ops.each_record_once(bronze(spark, data_dir, BRONZE_COLUMNS), fields), table)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack traces of all services grouped into known errors."""
    return ops.error_signatures(bronze(spark, data_dir, ["err", "spid", "time", "kubernetes_container_image"]))


def endpoint_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and response times of every HTTP endpoint per day, those of the bridge from its log files."""
    columns = ["msg", "time", "response_time"]
    lines = read_table(spark, data_dir, "log_lines").filter(path_in_service(F.col("file_path"), "bridge"))
    bridge = lines_to_bronze(lines).select(F.lit("bridge").alias("service"), *columns)
    return ops.endpoint_health(bronze(spark, data_dir, columns).unionByName(bridge))


QUARANTINE_TABLE = "log_line_quarantine"
CHECKED_TABLE = "checked_logs"


def quarantine_bad_log_lines(
    spark: SparkSession, data_dir: str, table: str | None = QUARANTINE_TABLE, checked_table: str = CHECKED_TABLE
) -> DataFrame:
    """Raw log lines a bronze table would hold as broken rows, with the reason.

    They are written to ``table``, and all other lines go on to the bronze table
    ``checked_table``; both are replaced on each run. Without ``table`` nothing is written.
    """
    lines = read_table(spark, data_dir, "log_lines")
    bad = ops.quarantine_lines(lines)
    if table is None:
        return bad
    overwrite_table(lines_to_bronze(ops.valid_lines(lines)), checked_table)
    return overwrite_table(bad, table)


# Reference SQL (DuckDB) for the jobs above.

_BRONZE_SQL = """
SELECT 'provisioning' AS service, * FROM provisioning_logs
UNION ALL SELECT 'billing', * FROM billing_logs
UNION ALL SELECT 'checklist', * FROM checklist_logs
"""

LATE_LOG_ARRIVALS_SQL = f"""
SELECT service, CAST(time AS DATE) AS day, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE epoch_us(processed_date) - epoch_us(time) > 3600000000)::BIGINT AS n_late,
  floor(max(epoch_us(processed_date) - epoch_us(time)) / 1000000)::BIGINT AS max_lag_seconds
FROM ({_BRONZE_SQL}) WHERE time IS NOT NULL GROUP BY 1, 2
"""

INGESTED_FILE_SUMMARY_SQL = f"""
SELECT service, record_file_path, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE time IS NULL)::BIGINT AS n_null_time, min(time) AS min_time, max(time) AS max_time,
  min(processed_date) AS first_processed, max(processed_date) AS last_processed
FROM ({_BRONZE_SQL}) GROUP BY 1, 2
"""

MESSAGE_TEMPLATES_SQL = f"""
WITH m AS (
  SELECT service, msg,
    array_to_string(list_transform(list_filter(regexp_split_to_array(msg, '[ \\t\\n\\x0B\\f\\r]+'), lambda p: p <> ''),
      lambda p: CASE WHEN regexp_matches(p, '[0-9]') THEN '<*>' ELSE p END), ' ') AS template
  FROM ({_BRONZE_SQL}) WHERE msg IS NOT NULL)
SELECT service, template, count(*)::BIGINT AS n_rows, min(msg) AS example FROM m GROUP BY 1, 2
"""

TRACE_SUMMARY_SQL = f"""
SELECT trace_token, count(*)::BIGINT AS n_rows, list_sort(list(DISTINCT service)) AS services,
  min(time) AS first_time, max(time) AS last_time,
  ((epoch_us(max(time)) - epoch_us(min(time))) // 1000)::BIGINT AS duration_ms,
  count(*) FILTER (WHERE level >= 50)::BIGINT AS n_errors
FROM ({_BRONZE_SQL}) WHERE trace_token IS NOT NULL GROUP BY 1
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT arg_min(file_path, (file_path, line_no)) AS file_path, arg_min(line_no, (file_path, line_no)) AS line_no,
  count(*)::BIGINT AS n_copies, list_sort(list(DISTINCT file_path)) AS files
FROM log_lines WHERE NOT regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*$')
GROUP BY value HAVING count(*) >= 2
"""

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

QUARANTINE_BAD_LOG_LINES_SQL = f"""
WITH l AS (
  SELECT file_path, line_no, value,
    CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM log_lines WHERE NOT regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]*')),
c AS (
  SELECT file_path, line_no, is_obj,
    CASE WHEN is_obj THEN json_type(value, '$.time') END AS tt,
    CASE WHEN is_obj THEN value->>'$.time' END AS tv,
    CASE WHEN is_obj THEN json_type(value, '$.msg') END AS mt
  FROM l)
SELECT file_path, line_no, CASE
    WHEN NOT is_obj THEN 'not_json'
    WHEN tt IS NULL OR tt = 'NULL' THEN 'no_time'
    WHEN NOT (regexp_full_match(tv, '{_ISO}') AND TRY_CAST(tv AS TIMESTAMPTZ) IS NOT NULL) THEN 'bad_time'
    WHEN mt IS NULL OR mt = 'NULL' THEN 'no_msg' END AS reason
FROM c
WHERE NOT is_obj OR tt IS NULL OR tt = 'NULL'
   OR NOT (regexp_full_match(tv, '{_ISO}') AND TRY_CAST(tv AS TIMESTAMPTZ) IS NOT NULL)
   OR mt IS NULL OR mt = 'NULL'
"""
