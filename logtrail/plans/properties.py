"""Per-property and per-account jobs built on the lifecycle events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators import graph
from logtrail.operators import lifecycle as lc
from logtrail.operators import properties as props
from logtrail.operators import status as st
from logtrail.operators.conversations import distinct_messages
from logtrail.plans.lifecycle import (
    CORRELATE_REQUESTS_BY_TRACE_SQL,
    CUSTOMER_LIFECYCLE_SQL,
    _raw,
    billing_events,
    lifecycle_timeline,
    new_business_events,
    provisioning_events,
    task_events,
)
from logtrail.sources.tables import read_table


def customer_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First provisioning, billing, task and new-business time per property."""
    return props.customer_milestones(lifecycle_timeline(spark, data_dir))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: provisioned properties that went on to billing, tasks and new business."""
    return props.onboarding_funnel(
        provisioning_events(spark, data_dir),
        billing_events(spark, data_dir),
        task_events(spark, data_dir),
        new_business_events(spark, data_dir),
    )


def account_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM account to property links with request and opportunity counts."""
    requests = lc.raw_new_business_requests(_raw(spark, data_dir))
    return props.account_properties(requests, provisioning_events(spark, data_dir))


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the account-property link graph."""
    requests = lc.raw_new_business_requests(_raw(spark, data_dir)).filter("accountId is not null and traceToken is not null")
    provisioned = provisioning_events(spark, data_dir).filter(props.is_property(F.col("spid")) & F.col("trace_token").isNotNull())
    return graph.connected_components(
        graph.token_links(
            requests.select("traceToken", "accountId"), provisioned.select(F.col("trace_token").alias("traceToken"), "spid")
        )
    )


def properties_without_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisioned properties that never got a billing plan."""
    return props.properties_without_billing(provisioning_events(spark, data_dir), billing_events(spark, data_dir))


def billing_without_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed properties with no provisioning event."""
    return props.billing_without_provisioning(billing_events(spark, data_dir), provisioning_events(spark, data_dir))


def billing_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First plan and each change of plan per property."""
    return props.billing_plan_changes(billing_events(spark, data_dir))


def task_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed onboarding tasks per property."""
    return props.task_progress(task_events(spark, data_dir))


def property_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of lifecycle activity per property, split by 30 quiet minutes."""
    return props.activity_sessions(lifecycle_timeline(spark, data_dir))


def lifecycle_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle events per month and kind, with subtotals and a grand total."""
    return props.monthly_rollup(lifecycle_timeline(spark, data_dir))


def answer_property_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to each property named in a chat question, and what it still lacks."""
    messages = distinct_messages(read_table(spark, data_dir, "chat_messages"))
    return props.answer_property_questions(messages, lifecycle_timeline(spark, data_dir))


def onboarding_process_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which onboarding step follows which, how often and after how long."""
    return props.process_map(lifecycle_timeline(spark, data_dir))


def property_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every property from all lifecycle events in one merge."""
    return st.property_status(lifecycle_timeline(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

CUSTOMER_MILESTONES_SQL = f"""
WITH l AS ({CUSTOMER_LIFECYCLE_SQL}),
m AS (
  SELECT spid,
    min(time) FILTER (WHERE msg = 'Provisioned nxs property product') AS first_provisioned,
    min(time) FILTER (WHERE msg = 'Created property billing plan') AS first_billing,
    min(time) FILTER (WHERE msg = 'Completed task') AS first_task,
    min(time) FILTER (WHERE msg IS NULL OR msg NOT IN ('Provisioned nxs property product',
        'Created property billing plan', 'Completed task')) AS first_new_business,
    count(DISTINCT taskCode) FILTER (WHERE taskCode <> '')::BIGINT AS n_distinct_tasks
  FROM l WHERE spid IS NOT NULL AND spid <> '' GROUP BY spid)
SELECT *, (epoch_us(first_billing) - epoch_us(first_provisioned)) / 3600000000.0 AS hours_to_billing FROM m
"""

ONBOARDING_FUNNEL_SQL = """
WITH p AS (SELECT DISTINCT product, spid FROM ({p}) WHERE spid IS NOT NULL AND spid <> ''),
b AS (SELECT DISTINCT spid FROM ({b})), t AS (SELECT DISTINCT spid FROM ({t})), n AS (SELECT DISTINCT spid FROM ({n}))
SELECT product, count(*)::BIGINT AS provisioned,
  count(*) FILTER (WHERE spid IN (SELECT spid FROM b))::BIGINT AS billed,
  count(*) FILTER (WHERE spid IN (SELECT spid FROM t))::BIGINT AS tasked,
  count(*) FILTER (WHERE spid IN (SELECT spid FROM n))::BIGINT AS new_business
FROM p GROUP BY product
"""

ACCOUNT_PROPERTIES_SQL = f"""
WITH j AS ({CORRELATE_REQUESTS_BY_TRACE_SQL})
SELECT accountId, spid, count(*)::BIGINT AS n_requests, count(DISTINCT opportunityId)::BIGINT AS n_opportunities,
  min(CASE WHEN regexp_matches(time_text, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(time_text AS TIMESTAMPTZ) END) AS first_time,
  max(CASE WHEN regexp_matches(time_text, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(time_text AS TIMESTAMPTZ) END) AS last_time
FROM j WHERE accountId IS NOT NULL AND spid IS NOT NULL AND spid <> ''
GROUP BY accountId, spid
"""

TASK_PROGRESS_SQL = """
SELECT spid, count(*)::BIGINT AS n_task_events,
  coalesce(list_sort(list(DISTINCT taskCode) FILTER (WHERE taskCode <> '')), []) AS tasks,
  min(time) AS first_time, max(time) AS last_time, bool_or(taskCode = '') AS has_unnamed
FROM ({t}) WHERE spid IS NOT NULL AND spid <> '' GROUP BY spid
"""

PROPERTIES_WITHOUT_BILLING_SQL = """
SELECT spid, min(time) AS first_provisioned, count(*)::BIGINT AS n_provisioning_events,
  list_sort(list(DISTINCT product)) AS products
FROM ({p}) WHERE spid IS NOT NULL AND spid <> ''
  AND spid NOT IN (SELECT spid FROM ({b}) WHERE spid IS NOT NULL)
GROUP BY spid
"""

BILLING_WITHOUT_PROVISIONING_SQL = """
SELECT spid, count(*)::BIGINT AS n_billing_events, min(time) AS first_billing,
  list_sort(list(DISTINCT billingPlan)) AS plans
FROM ({b}) WHERE spid IS NOT NULL AND spid <> ''
  AND spid NOT IN (SELECT spid FROM ({p}) WHERE spid IS NOT NULL)
GROUP BY spid
"""

BILLING_PLAN_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT spid, time, billingPlan AS plan FROM ({b})
           WHERE spid IS NOT NULL AND spid <> '' AND time IS NOT NULL),
w AS (SELECT *, lag(plan) OVER (PARTITION BY spid ORDER BY time, plan) AS previous_plan FROM d)
SELECT spid, time, previous_plan, plan FROM w WHERE previous_plan IS NULL OR previous_plan <> plan
"""

PROPERTY_ACTIVITY_SESSIONS_SQL = f"""
WITH l AS (SELECT spid, time, msg FROM ({CUSTOMER_LIFECYCLE_SQL})
           WHERE spid IS NOT NULL AND spid <> '' AND time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL
                       OR epoch_us(time) - epoch_us(lag(time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM l WINDOW w AS (PARTITION BY spid ORDER BY time)),
n AS (SELECT *, sum(s) OVER (PARTITION BY spid ORDER BY time, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT spid, min(time) AS session_start, max(time) AS session_end, count(*)::BIGINT AS n_events,
  list_sort(list(DISTINCT msg)) AS kinds
FROM n GROUP BY spid, sid
"""

LIFECYCLE_MONTHLY_ROLLUP_SQL = f"""
WITH l AS (SELECT strftime(time, '%Y-%m') AS month, msg, CASE WHEN spid <> '' THEN spid END AS p
           FROM ({CUSTOMER_LIFECYCLE_SQL}))
SELECT CASE grouping(month, msg) WHEN 0 THEN 'month_msg' WHEN 1 THEN 'month' ELSE 'all' END AS level,
  month, msg, count(*)::BIGINT AS n_rows, count(DISTINCT p)::BIGINT AS n_properties
FROM l GROUP BY ROLLUP (month, msg)
"""


def _fill(sql: str) -> str:
    from logtrail.plans.lifecycle import (
        BILLING_EVENTS_SQL,
        NEW_BUSINESS_EVENTS_SQL,
        PROVISIONING_EVENTS_SQL,
        TASK_EVENTS_SQL,
    )

    return (
        sql.replace("({p})", f"({PROVISIONING_EVENTS_SQL})")
        .replace("({b})", f"({BILLING_EVENTS_SQL})")
        .replace("({t})", f"({TASK_EVENTS_SQL})")
        .replace("({n})", f"({NEW_BUSINESS_EVENTS_SQL})")
    )


ONBOARDING_FUNNEL_SQL = _fill(ONBOARDING_FUNNEL_SQL)
TASK_PROGRESS_SQL = _fill(TASK_PROGRESS_SQL)
PROPERTIES_WITHOUT_BILLING_SQL = _fill(PROPERTIES_WITHOUT_BILLING_SQL)
BILLING_WITHOUT_PROVISIONING_SQL = _fill(BILLING_WITHOUT_PROVISIONING_SQL)
BILLING_PLAN_CHANGES_SQL = _fill(BILLING_PLAN_CHANGES_SQL)


def onboarding_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: approximate median and tail hours from provisioning to billing."""
    return props.onboarding_time_percentiles(provisioning_events(spark, data_dir), lifecycle_timeline(spark, data_dir))
