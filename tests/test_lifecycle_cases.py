"""Hand-worked cases for the lifecycle extraction rules, on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from logtrail.operators import lifecycle as lc

LOG_SCHEMA = "time timestamp, msg string, spid string, trace_token string"


def _logs(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


T = dt.datetime(2024, 5, 1, 12, 0)


def test_provisioning_extracts_from_text_and_relabels(spark):
    # Made-up provisioning log lines.
    rows = [
        (T, "provisioned nxs property product spid=1a2b3c4d-5e6f product=channel-manager", "ignored", "t1"),
        (T, "provisioned nxs property product", "x", "t2"),
        (T, "provisioned nxs property product spid=ABCDEF12-3456 product=Booking2go", None, None),
        (T, "xx provisioned nxs property product spid=00ff-1 product=pay_links spid=99", None, "t3"),
        (T, "Provisioned nxs property product spid=1 product=a", None, None),
        (T, None, None, None),
    ]
    got = [tuple(r) for r in lc.provisioning_events(_logs(spark, rows)).collect()]
    label = lc.PROVISIONING_LABEL
    assert sorted(got, key=repr) == sorted([
        (T, label, "1a2b3c4d-5e6f", "channel-manager", "t1"),
        (T, label, "", "", "t2"),
        (T, label, "", "", None),
        (T, label, "00ff-1", "pay", "t3"),
    ], key=repr)


def test_billing_plan_needs_one_blank_then_a_word(spark):
    # Made-up billing log lines.
    rows = [
        (T, "created property billing plan pro-annual", "p1", None),
        (T, "created property billing plan growth_annual", "p2", None),
        (T, "created property billing plan  doubled", "p3", None),
        (T, "created property billing plan", "p4", None),
        (T, "Created property billing plan basic", "p5", None),
        (T, "created property billing plan  x created property billing plan team", "p6", None),
    ]
    got = {r.spid: (r.billingPlan, r.product, r.msg) for r in lc.billing_events(_logs(spark, rows)).collect()}
    label = lc.BILLING_LABEL
    assert got == {"p1": ("pro", None, label), "p2": ("growth_annual", None, label), "p3": ("", None, label),
                   "p4": ("", None, label), "p6": ("team", None, label)}


def test_task_code_is_the_rest_after_the_last_for_task(spark):
    # Made-up checklist log lines.
    rows = [
        (T, "Updated property 1a for task set rates", "p1", None),
        (T, "Updated property 1a for task a for task rates 2", "p2", None),
        (T, "Updated property 1a settings", "p3", None),
        (T, "Updated property 1a for task photos  ", "p4", None),
        (T, "Updated property 1a for task réglage tarifs", "p5", None),
        (T, "Updated propertyfor task x", "p6", None),
        (T, "updated property 1a for task lower", "p7", None),
    ]
    got = {r.spid: r.taskCode for r in lc.task_events(_logs(spark, rows)).collect()}
    assert got == {"p1": "set rates", "p2": "rates 2", "p3": "", "p4": "photos  ", "p5": "réglage tarifs",
                   "p6": ""}


def _raw(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _events(spark, rows):
    return spark.createDataFrame(rows, "time timestamp, msg string, spid string, product string, trace_token string")


def test_new_business_one_row_per_time_text(spark):
    marker = lc.NEW_BUSINESS_MARKER
    # Made-up integration lines: two requests share a time, one line is broken,
    # one has the marker only in another field, one repeats a key.
    raw = _raw(spark, [
        f'{{"time": "2024-05-01T10:00:00.000Z", "msg": "{marker}", "accountId": "a2", "traceToken": "t1"}}',
        f'{{"time": "2024-05-01T10:00:00.000Z", "msg": "{marker}", "accountId": "a1", "traceToken": "t2"}}',
        f'{{"time": "2024-05-01T11:00:00.000Z", "msg": "{marker}", "accountId": "a3", "traceToken": "t1"',
        f'{{"time": "2024-05-01 12:00:00", "msg": "request queued", "note": "{marker}", "traceToken": "t1"}}',
        f'{{"msg": "{marker}", "accountId": "a4", "traceToken": "t1"}}',
        f'{{"msg": "{marker}", "accountId": "a5", "traceToken": "t2"}}',
        f'{{"time": "2024-05-01T13:00:00Z", "time": "x", "msg": "{marker}", "traceToken": "t9"}}',
    ])
    events = _events(spark, [
        (T, lc.PROVISIONING_LABEL, "bbb", "p", "t1"),
        (T, lc.PROVISIONING_LABEL, "aaa", "p", "t1"),
        (T, lc.PROVISIONING_LABEL, "ccc", "p", "t2"),
    ])
    requests = lc.raw_new_business_requests(raw)
    assert requests.count() == 7
    joined = lc.correlate_requests_by_trace(requests, events)
    assert joined.count() == 2 + 1 + 2 + 2 + 1 + 0
    got = sorted((tuple(r) for r in lc.new_business_events(requests, events).collect()), key=repr)
    assert got == sorted([
        (dt.datetime(2024, 5, 1, 10, 0), marker, "aaa", "a2", None),
        (dt.datetime(2024, 5, 1, 12, 0), "request queued", "aaa", None, None),
        (None, marker, "aaa", "a4", None),
    ], key=repr)
    fan = {r.traceToken: (r.n_requests, r.n_events, r.n_joined) for r in lc.trace_fanout(requests, events).collect()}
    assert fan == {"t1": (3, 2, 6), "t2": (2, 1, 2)}


def test_timeline_keeps_empty_apart_from_null(spark):
    prov = _logs(spark, [(T, "provisioned nxs property product", "s", "t")])
    bill = _logs(spark, [(None, "created property billing plan pro", "p1", None)])
    check = _logs(spark, [(T, "Updated property x settings", "p1", None)])
    raw = _raw(spark, [])
    timeline = lc.customer_lifecycle(prov, bill, check, raw)
    assert timeline.columns == list(lc.LIFECYCLE_COLUMNS)
    rows = {r.msg: r for r in timeline.collect()}
    assert rows[lc.PROVISIONING_LABEL].spid == "" and rows[lc.PROVISIONING_LABEL].billingPlan is None
    assert rows[lc.BILLING_LABEL].time is None and rows[lc.BILLING_LABEL].product is None
    assert rows[lc.TASK_LABEL].taskCode == "" and rows[lc.TASK_LABEL].accountId is None
    first = lc.order_timeline(timeline).first()
    assert first.time is None
    counts = {r.stage: r.n_rows for r in lc.stage_counts(prov, bill, check, raw).collect()}
    assert counts == {"provisioning": 1, "billing": 1, "tasks": 1, "raw_new_business": 0, "joined": 0,
                      "new_business": 0, "lifecycle": 3}


def test_preview_ranks_a_full_order(spark):
    rows = [(T + dt.timedelta(minutes=i % 7), "provisioned nxs property product spid=%02x" % i, None, None)
            for i in range(30)]
    prov = _logs(spark, rows)
    empty = _logs(spark, [])
    timeline = lc.customer_lifecycle(prov, empty, empty, _raw(spark, []))
    top = lc.preview(timeline, 20).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    keys = [(r.time, r.spid) for r in top]
    assert keys == sorted(keys)
    full = sorted((r.time, r.spid) for r in timeline.select("time", "spid").collect())
    assert keys == full[:20]
    assert timeline.filter(F.col("spid") == "").count() == 0


def test_most_requests_on_one_token(spark):
    from logtrail.operators.lifecycle import new_business_events

    # Made-up requests, nine tenths of them on one trace token.
    requests = spark.range(2000).selectExpr(
        "concat('2024-05-01T00:00:00.', lpad(id, 6, '0'), 'Z') as time_text", "'m' as msg", "'a' as accountId",
        "'o' as opportunityId", "if(id % 10 = 0, concat('t', id), 'hot') as traceToken",
    )
    provisioned = spark.createDataFrame([("p2", "hot"), ("p1", "hot"), ("p3", "t10")], "spid string, trace_token string")
    got = new_business_events(requests, provisioned).groupBy("spid").count().collect()
    assert {r["spid"]: r["count"] for r in got} == {"p1": 1800, "p3": 1}
