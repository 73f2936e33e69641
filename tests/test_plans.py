"""Physical plans: filters reach the scan, no cartesian products, no Python outside model calls."""

import pytest

from logtrail.plans import conversations, lifecycle, logs, properties, reservations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    lifecycle.provisioning_events, lifecycle.billing_events, lifecycle.task_events,
    lifecycle.correlate_requests_by_trace, lifecycle.new_business_events, lifecycle.lifecycle_timeline,
    lifecycle.lifecycle_stage_counts, lifecycle.lifecycle_preview, lifecycle.trace_fanout_skew,
    properties.customer_milestones, properties.onboarding_funnel, properties.account_properties,
    properties.properties_without_billing, properties.billing_without_provisioning,
    properties.billing_plan_changes, properties.task_progress, properties.property_activity_sessions,
    properties.lifecycle_monthly_rollup, logs.late_log_arrivals, logs.ingested_file_summary,
    logs.message_templates, logs.trace_summary, logs.distinct_properties_daily_approx,
    logs.duplicate_log_lines, reservations.explode_trace_payloads, reservations.delivery_outcomes,
    reservations.explain_reservations, reservations.lookup_reservations, reservations.profile_trace_payloads,
    conversations.render_messages, conversations.match_tool_calls, conversations.build_eval_requests,
    conversations.flatten_agent_events, conversations.tool_usage_summary, conversations.prepend_system_prompt,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "PythonUDF", "MapInPandas"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job,pushed", [
    (lifecycle.provisioning_events, "StringContains(msg,provisioned nxs property product)"),
    (lifecycle.billing_events, "StringContains(msg,created property billing plan)"),
    (lifecycle.task_events, "StringContains(msg,Updated property)"),
    (lifecycle.new_business_events, "StringContains(value,Received request to get new business)"),
    (lifecycle.new_business_events, "StringStartsWith(file_path,logs/svc-integration.raw/)"),
])
def test_marker_filters_reach_the_scan(spark, sf01, job, pushed):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert pushed in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(logs.trace_summary(spark, sf01))
    assert "ReadSchema: struct<level:bigint,time:timestamp,trace_token:string>" in plan
    assert "kubernetes_pod_name" not in plan and "err:" not in plan
