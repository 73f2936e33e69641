"""One current-status row per property, from lifecycle events.

Every column is a mergeable aggregate (counts add, first and last times take the least and
greatest, the latest product, plan and task is a maximum over (time, value)), so events may
arrive in any order and in any batches; see ``streaming.incremental.run_property_status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.operators.lifecycle import BILLING_LABEL, PROVISIONING_LABEL, TASK_LABEL
from logtrail.operators.properties import is_property


def _latest(label: str, value: str):
    ok = (
        (F.col("msg") == label)
        & F.col("time").isNotNull()
        & F.col(value).isNotNull()
        & (F.col(value) != "")
    )
    return F.max(F.when(ok, F.struct(F.col("time").alias("t"), F.col(value).alias("v"))))


def property_status(events: DataFrame) -> DataFrame:
    """Status of every property; ``events`` may be a stream."""
    msg = F.col("msg")
    merged = events.filter(is_property(F.col("spid"))).groupBy("spid").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        _latest(PROVISIONING_LABEL, "product").alias("product_s"),
        _latest(BILLING_LABEL, "billingPlan").alias("plan_s"),
        _latest(TASK_LABEL, "taskCode").alias("task_s"),
        F.max(msg.isNull() | ~msg.isin(PROVISIONING_LABEL, BILLING_LABEL, TASK_LABEL)).alias("has_new_business"),
    )
    return merged.select(
        "spid", "n_events", "first_seen", "last_seen",
        F.col("product_s.v").alias("product"),
        F.col("plan_s.v").alias("billing_plan"),
        F.col("task_s.v").alias("last_task"),
        "has_new_business",
    )
