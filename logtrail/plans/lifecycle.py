"""Lifecycle jobs over the bronze service tables and the raw integration lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators import lifecycle as lc
from logtrail.sources.logs import integration_raw_lines, path_of_integration
from logtrail.sources.tables import overwrite_table, read_table

LIFECYCLE_TABLE = "customer_lifecycle"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return integration_raw_lines(read_table(spark, data_dir, "log_lines"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "provisioning_logs"),
        read_table(spark, data_dir, "billing_logs"),
        read_table(spark, data_dir, "checklist_logs"),
        _raw(spark, data_dir),
    )


def provisioning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisioning events (property id and product) from the provisioning logs."""
    return lc.provisioning_events(read_table(spark, data_dir, "provisioning_logs"))


def billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing-plan creations from the billing logs."""
    return lc.billing_events(read_table(spark, data_dir, "billing_logs"))


def task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding-task completions from the checklist logs."""
    return lc.task_events(read_table(spark, data_dir, "checklist_logs"))


def correlate_requests_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (new-business request, provisioning event) pair sharing a trace token."""
    requests = lc.raw_new_business_requests(_raw(spark, data_dir))
    return lc.correlate_requests_by_trace(requests, provisioning_events(spark, data_dir))


def new_business_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-business requests tied to properties, one per request time."""
    requests = lc.raw_new_business_requests(_raw(spark, data_dir))
    return lc.new_business_events(requests, provisioning_events(spark, data_dir))


def new_business_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every new-business request: kept, merged into another, or without a property."""
    lines = read_table(spark, data_dir, "log_lines").filter(path_of_integration(F.col("file_path")))
    return lc.audit_requests(lc.raw_new_business_requests(lines, "file_path", "line_no"), provisioning_events(spark, data_dir))


def lifecycle_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unsaved lifecycle timeline (all four event kinds, unsorted)."""
    return lc.customer_lifecycle(*_inputs(spark, data_dir))


def customer_lifecycle(spark: SparkSession, data_dir: str, table: str = LIFECYCLE_TABLE) -> DataFrame:
    """Build the lifecycle timeline, save it as ``table`` (replacing it), return the saved table."""
    return overwrite_table(lc.order_timeline(lifecycle_timeline(spark, data_dir)), table)


def lifecycle_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per lifecycle stage and of the whole timeline."""
    return lc.stage_counts(*_inputs(spark, data_dir))


def lifecycle_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty earliest lifecycle events, ranked."""
    return lc.preview(lifecycle_timeline(spark, data_dir), 20)


def trace_fanout_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace token: requests, provisioning events and the join rows they produce."""
    requests = lc.raw_new_business_requests(_raw(spark, data_dir))
    return lc.trace_fanout(requests, provisioning_events(spark, data_dir))


# Reference SQL (DuckDB dialect, tables registered as views, session in UTC) stating
# what each job returns; the test suite compares the jobs with these.

PROVISIONING_EVENTS_SQL = """
SELECT time, 'Provisioned nxs property product' AS msg,
       regexp_extract(msg, 'spid=([0-9a-f-]*)', 1) AS spid,
       regexp_extract(msg, 'product=([a-z-]*)', 1) AS product,
       trace_token
FROM provisioning_logs
WHERE contains(msg, 'provisioned nxs property product')
"""

BILLING_EVENTS_SQL = """
SELECT time, 'Created property billing plan' AS msg, spid, CAST(NULL AS VARCHAR) AS product,
       regexp_extract(msg, 'created property billing plan[ \\t\\n\\x0B\\f\\r]([A-Za-z0-9_]+)', 1) AS billingPlan
FROM billing_logs
WHERE contains(msg, 'created property billing plan')
"""

TASK_EVENTS_SQL = """
SELECT time, 'Completed task' AS msg, spid,
       regexp_extract(msg, 'Updated property[^\\n\\r]+for task[ \\t\\n\\x0B\\f\\r]([^\\n\\r]*)', 1) AS taskCode
FROM checklist_logs
WHERE contains(msg, 'Updated property')
"""

RAW_REQUESTS_SQL = """
SELECT CASE WHEN json_valid(value) THEN value->>'$.time' END AS time_text,
       CASE WHEN json_valid(value) THEN value->>'$.msg' END AS msg,
       CASE WHEN json_valid(value) THEN value->>'$.accountId' END AS accountId,
       CASE WHEN json_valid(value) THEN value->>'$.opportunityId' END AS opportunityId,
       CASE WHEN json_valid(value) THEN value->>'$.traceToken' END AS traceToken
FROM log_lines
WHERE starts_with(file_path, 'logs/svc-integration.raw/')
  AND contains(value, 'Received request to get new business')
"""

CORRELATE_REQUESTS_BY_TRACE_SQL = f"""
WITH r AS ({RAW_REQUESTS_SQL}), p AS ({PROVISIONING_EVENTS_SQL})
SELECT r.time_text, r.msg, p.spid, r.accountId, r.opportunityId, r.traceToken
FROM r JOIN p ON r.traceToken = p.trace_token
"""

NEW_BUSINESS_EVENTS_SQL = f"""
WITH j AS ({CORRELATE_REQUESTS_BY_TRACE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY time_text
            ORDER BY spid ASC NULLS LAST, accountId ASC NULLS LAST,
                     opportunityId ASC NULLS LAST, msg ASC NULLS LAST) AS rn
  FROM j)
SELECT CASE WHEN regexp_matches(time_text, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS time,
       msg, spid, accountId, opportunityId
FROM ranked WHERE rn = 1
"""

CUSTOMER_LIFECYCLE_SQL = f"""
SELECT time, msg, spid, product, NULL::VARCHAR AS billingPlan, NULL::VARCHAR AS accountId,
       NULL::VARCHAR AS opportunityId, NULL::VARCHAR AS taskCode FROM ({PROVISIONING_EVENTS_SQL})
UNION ALL
SELECT time, msg, spid, product, billingPlan, NULL, NULL, NULL FROM ({BILLING_EVENTS_SQL})
UNION ALL
SELECT time, msg, spid, NULL, NULL, NULL, NULL, taskCode FROM ({TASK_EVENTS_SQL})
UNION ALL
SELECT time, msg, spid, NULL, NULL, accountId, opportunityId, NULL FROM ({NEW_BUSINESS_EVENTS_SQL})
"""

LIFECYCLE_STAGE_COUNTS_SQL = f"""
SELECT 'provisioning' AS stage, count(*)::BIGINT AS n_rows FROM ({PROVISIONING_EVENTS_SQL})
UNION ALL SELECT 'billing', count(*)::BIGINT FROM ({BILLING_EVENTS_SQL})
UNION ALL SELECT 'tasks', count(*)::BIGINT FROM ({TASK_EVENTS_SQL})
UNION ALL SELECT 'raw_new_business', count(*)::BIGINT FROM ({RAW_REQUESTS_SQL})
UNION ALL SELECT 'joined', count(*)::BIGINT FROM ({CORRELATE_REQUESTS_BY_TRACE_SQL})
UNION ALL SELECT 'new_business', count(*)::BIGINT FROM ({NEW_BUSINESS_EVENTS_SQL})
UNION ALL SELECT 'lifecycle', count(*)::BIGINT FROM ({CUSTOMER_LIFECYCLE_SQL})
"""

LIFECYCLE_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY time ASC NULLS FIRST, msg ASC NULLS FIRST, spid ASC NULLS FIRST,
        product ASC NULLS FIRST, billingPlan ASC NULLS FIRST, accountId ASC NULLS FIRST,
        opportunityId ASC NULLS FIRST, taskCode ASC NULLS FIRST))::INT AS rank, *
FROM ({CUSTOMER_LIFECYCLE_SQL})
QUALIFY rank <= 20
"""

TRACE_FANOUT_SKEW_SQL = f"""
WITH r AS (SELECT traceToken, count(*) AS n FROM ({RAW_REQUESTS_SQL}) WHERE traceToken IS NOT NULL GROUP BY 1),
     p AS (SELECT trace_token, count(*) AS n FROM ({PROVISIONING_EVENTS_SQL}) WHERE trace_token IS NOT NULL GROUP BY 1)
SELECT r.traceToken, r.n::BIGINT AS n_requests, p.n::BIGINT AS n_events, (r.n * p.n)::BIGINT AS n_joined
FROM r JOIN p ON r.traceToken = p.trace_token
"""
