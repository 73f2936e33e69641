"""Customer lifecycle: business events mined from service logs, merged into one timeline.

Each event kind is a rule: a literal marker that selects log rows, the label
that replaces the message, and the fields pulled out of the original message.
Extraction always reads the original ``msg``; the label is applied in the same
projection, so it never feeds a pattern.

Failed extractions give ``''`` (not null); a column an event kind lacks is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrail.functions.text import iso_timestamp, json_object, least_first
from logtrail.session import checkpoint_root

# Marker phrases that select business lines, and the labels that replace them.
PROVISIONING_MARKER = "provisioned nxs property product"
PROVISIONING_LABEL = "Provisioned nxs property product"
BILLING_MARKER = "created property billing plan"
BILLING_LABEL = "Created property billing plan"
TASK_MARKER = "Updated property"
TASK_LABEL = "Completed task"
NEW_BUSINESS_MARKER = "Received request to get new business"

# Extraction patterns (Java regex, group 1 is the value).
SPID_PATTERN = r"spid=([0-9a-f-]*)"
PRODUCT_PATTERN = r"product=([a-z-]*)"
BILLING_PLAN_PATTERN = r"created property billing plan\s(\w+)"
TASK_CODE_PATTERN = r"Updated property.+for task\s(.*)"

# The raw-line JSON keys read for new-business requests.
RAW_REQUEST_KEYS = ("time", "msg", "accountId", "opportunityId", "traceToken")

LIFECYCLE_COLUMNS = (
    "time", "msg", "spid", "product", "billingPlan", "accountId", "opportunityId", "taskCode",
)

_STRING = "string"


def _marked(logs: DataFrame, marker: str) -> DataFrame:
    # Literal, case-sensitive substring; a null msg never matches. Reaches the
    # Parquet scan as a pushed StringContains filter.
    return logs.filter(F.col("msg").contains(marker))


def provisioning_events(logs: DataFrame) -> DataFrame:
    """Provisioning events from the provisioning bronze table.

    ``spid`` and ``product`` come from the message text (the stored ``spid``
    column is ignored). Output: time, msg, spid, product, trace_token.
    """
    msg = F.col("msg")
    return _marked(logs, PROVISIONING_MARKER).select(
        "time",
        F.lit(PROVISIONING_LABEL).alias("msg"),
        F.regexp_extract(msg, SPID_PATTERN, 1).alias("spid"),
        F.regexp_extract(msg, PRODUCT_PATTERN, 1).alias("product"),
        "trace_token",
    )


def billing_events(logs: DataFrame) -> DataFrame:
    """Billing-plan creations from the billing bronze table.

    The plan is the word after the marker and one white-space character
    (``pro-annual`` gives ``pro``). Output: time, msg, spid, product (null), billingPlan.
    """
    msg = F.col("msg")
    return _marked(logs, BILLING_MARKER).select(
        "time",
        F.lit(BILLING_LABEL).alias("msg"),
        "spid",
        F.lit(None).cast(_STRING).alias("product"),
        F.regexp_extract(msg, BILLING_PLAN_PATTERN, 1).alias("billingPlan"),
    )


def task_events(logs: DataFrame) -> DataFrame:
    """Onboarding-task completions from the checklist bronze table.

    The task code is the rest of the line after the last ``for task`` that
    follows the marker. Output: time, msg, spid, taskCode.
    """
    msg = F.col("msg")
    return _marked(logs, TASK_MARKER).select(
        "time",
        F.lit(TASK_LABEL).alias("msg"),
        "spid",
        F.regexp_extract(msg, TASK_CODE_PATTERN, 1).alias("taskCode"),
    )


def raw_new_business_requests(raw: DataFrame, *others: str) -> DataFrame:
    """New-business requests from unparsed integration lines (column ``value``).

    The marker test runs on the whole line before any parsing, so it also hits
    a marker held in another field. Fields are read with JSONPath: strings
    unquoted, other values as JSON text, the first value of a repeated key,
    null for an absent key or broken JSON. Output: time_text, msg, accountId,
    opportunityId, traceToken, and the columns ``others`` of ``raw``.
    """
    value = F.col("value")
    lines = raw.filter(value.contains(NEW_BUSINESS_MARKER)).withColumn("value", json_object(value))
    fields = [F.get_json_object(value, f"$.{k}").alias(k) for k in RAW_REQUEST_KEYS]
    return lines.select(*fields, *others).withColumnRenamed("time", "time_text")


def correlate_requests_by_trace(requests: DataFrame, provisioned: DataFrame) -> DataFrame:
    """Give each request the ``spid`` of every provisioning event in its trace.

    Inner equi-join on the trace token, many-to-many and without a time bound;
    null and unmatched tokens drop out. Both sides grow with the logs, so no
    broadcast is forced; adaptive execution splits a hot token's partition.
    """
    r = requests.alias("r")
    p = provisioned.alias("p")
    return r.join(p, F.col("r.traceToken") == F.col("p.trace_token"), "inner").select(
        F.col("r.time_text").alias("time_text"),
        F.col("r.msg").alias("msg"),
        F.col("p.spid").alias("spid"),
        F.col("r.accountId").alias("accountId"),
        F.col("r.opportunityId").alias("opportunityId"),
        F.col("r.traceToken").alias("traceToken"),
    )


def least_spid_per_trace(provisioned: DataFrame) -> DataFrame:
    """One row per non-null trace token with the least provisioned ``spid``."""
    return (
        provisioned.filter(F.col("trace_token").isNotNull())
        .groupBy("trace_token")
        .agg(F.min("spid").alias("spid"))
    )


def new_business_events(requests: DataFrame, provisioned: DataFrame) -> DataFrame:
    """New-business events: correlated requests reduced to one row per time text.

    Per distinct ``time_text`` (raw text; all null times form one group) the
    survivor is the least correlated row by (spid, accountId, opportunityId,
    msg), nulls last. Because a request's best pairing is always with the least
    ``spid`` of its trace, the provisioning side is first reduced to one row per
    token: the join then produces one row per request instead of the full
    request x event fan-out. The reduced side is checkpointed, which lets adaptive
    execution split the requests of a hot token over several tasks.
    """
    checkpoint_root(provisioned.sparkSession)
    best = least_spid_per_trace(provisioned).checkpoint().alias("p")
    r = requests.alias("r")
    joined = r.join(best, F.col("r.traceToken") == F.col("p.trace_token"), "inner").select(
        "r.time_text", "r.msg", "p.spid", "r.accountId", "r.opportunityId"
    )
    return least_per_time(joined)


def least_per_time(correlated: DataFrame) -> DataFrame:
    """New-business events: of each time text, the least row by (spid, accountId, opportunityId, msg), nulls last."""
    order = least_first(F.col("spid"), F.col("accountId"), F.col("opportunityId"), F.col("msg"))
    survivors = correlated.groupBy("time_text").agg(F.min(order).alias("w"))
    return survivors.select(
        iso_timestamp(F.col("time_text")).alias("time"),
        F.col("w.v3").alias("msg"),
        F.col("w.v0").alias("spid"),
        F.col("w.v1").alias("accountId"),
        F.col("w.v2").alias("opportunityId"),
    )


def audit_requests(requests: DataFrame, provisioned: DataFrame) -> DataFrame:
    """What became of every new-business request (which also has file_path and line_no).

    ``fate`` is no_token, no_provisioning (no event has its token), kept (its event is in the
    timeline, copies of it included) or merged (another request of the same time was kept).
    A request's least property decides alone whether it was kept, as for the events themselves.
    """
    checkpoint_root(provisioned.sparkSession)
    best = least_spid_per_trace(provisioned).withColumnRenamed("trace_token", "traceToken").checkpoint()
    order = least_first(F.col("spid"), F.col("accountId"), F.col("opportunityId"), F.col("msg"))
    traced = requests.join(best, "traceToken", "left").select(
        "file_path", "line_no", "accountId", "opportunityId", "time_text", "traceToken", order.alias("this")
    ).checkpoint()
    found = F.col("this.v0").isNotNull()
    kept = traced.filter(found).groupBy(F.col("time_text").alias("at")).agg(F.min("this").alias("kept")).checkpoint()
    fate = (
        F.when(F.col("traceToken").isNull(), "no_token")
        .when(~found, "no_provisioning")
        .when(F.col("this") == F.col("kept"), "kept")
        .otherwise("merged")
    )
    joined = traced.join(kept, F.col("time_text").eqNullSafe(F.col("at")), "left")
    return joined.select("file_path", "line_no", "accountId", "opportunityId", fate.alias("fate"))


def to_lifecycle_columns(df: DataFrame) -> DataFrame:
    """Project an event branch onto the eight lifecycle columns (missing ones null)."""
    cols: list[Column] = []
    present = set(df.columns)
    for name in LIFECYCLE_COLUMNS:
        if name in present:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("timestamp" if name == "time" else _STRING).alias(name))
    return df.select(*cols)


def union_events(*branches: DataFrame) -> DataFrame:
    """Union event branches by name onto the lifecycle columns; duplicates stay."""
    aligned = [to_lifecycle_columns(b) for b in branches]
    out = aligned[0]
    for b in aligned[1:]:
        out = out.unionByName(b)
    return out


def customer_lifecycle(
    provisioning_logs: DataFrame,
    billing_logs: DataFrame,
    checklist_logs: DataFrame,
    raw_lines: DataFrame,
) -> DataFrame:
    """The lifecycle timeline: all four event kinds as one unsorted DataFrame.

    ``time`` is a timestamp in every branch. Sorting is left to the writer
    (:func:`order_timeline`) so that only the saved table pays for it.
    """
    prov = provisioning_events(provisioning_logs)
    return union_events(
        prov,
        billing_events(billing_logs),
        task_events(checklist_logs),
        new_business_events(raw_new_business_requests(raw_lines), prov),
    )


def order_timeline(df: DataFrame) -> DataFrame:
    """Sort the timeline by time ascending, nulls first.

    The remaining columns only break ties; they let the range partitioner split
    a run of equal (or null) times over several tasks instead of one.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in LIFECYCLE_COLUMNS])


def trace_fanout(requests: DataFrame, provisioned: DataFrame) -> DataFrame:
    """Per trace token on both sides: requests, events and the join rows they make.

    Counts each side per token before joining, so the skew is measured without
    producing the fan-out.
    """
    req = (
        requests.filter(F.col("traceToken").isNotNull())
        .groupBy("traceToken")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    ev = (
        provisioned.filter(F.col("trace_token").isNotNull())
        .groupBy(F.col("trace_token").alias("traceToken"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    return req.join(ev, "traceToken", "inner").select(
        "traceToken",
        "n_requests",
        "n_events",
        (F.col("n_requests") * F.col("n_events")).alias("n_joined"),
    )


def stage_counts(
    provisioning_logs: DataFrame,
    billing_logs: DataFrame,
    checklist_logs: DataFrame,
    raw_lines: DataFrame,
) -> DataFrame:
    """Row counts of every lifecycle stage, computed without materialising the join.

    Requests are pre-aggregated once per (trace token, time text) and
    provisioning events once per token; every count derives from those two
    small aggregates (shared through exchange reuse): ``joined`` is the sum of
    per-token products, ``new_business`` the number of distinct time texts
    (null counted once) among requests whose token has an event. Law:
    lifecycle = provisioning + billing + tasks + new_business.
    """
    checkpoint_root(provisioning_logs.sparkSession)
    prov = provisioning_events(provisioning_logs)
    requests = raw_new_business_requests(raw_lines)
    req = requests.groupBy("traceToken", "time_text").agg(F.count(F.lit(1)).alias("n"))
    ev = (
        prov.filter(F.col("trace_token").isNotNull())
        .groupBy(F.col("trace_token").alias("traceToken"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .checkpoint()
    )
    matched = req.filter(F.col("traceToken").isNotNull()).join(ev, "traceToken", "inner")

    def total(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows")

    def summed(df: DataFrame, value, stage: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("n_rows")).select(
            F.lit(stage).alias("stage"), "n_rows"
        )

    parts = (
        total(prov, "provisioning")
        .unionByName(total(billing_events(billing_logs), "billing"))
        .unionByName(total(task_events(checklist_logs), "tasks"))
        .unionByName(summed(req, F.col("n"), "raw_new_business"))
        .unionByName(summed(matched, F.col("n") * F.col("n_events"), "joined"))
        .unionByName(total(matched.select("time_text").distinct(), "new_business"))
    )
    # Fold the six counts into one row, add their law-defined total, unfold again:
    # one lineage, no re-computation of the branches.
    stages = ["provisioning", "billing", "tasks", "raw_new_business", "joined", "new_business"]
    wide = parts.agg(
        *[F.sum(F.when(F.col("stage") == s, F.col("n_rows"))).cast("long").alias(s) for s in stages]
    )
    wide = wide.withColumn(
        "lifecycle",
        F.col("provisioning") + F.col("billing") + F.col("tasks") + F.col("new_business"),
    )
    return wide.unpivot([], stages + ["lifecycle"], "stage", "n_rows")


def preview(timeline: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest timeline rows, fully ordered, numbered 1..n as ``rank``.

    A top-k (``TakeOrderedAndProject``): each task keeps its own best ``n`` rows,
    so only ``n`` rows per task reach the final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in LIFECYCLE_COLUMNS]
    top = timeline.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *LIFECYCLE_COLUMNS)
