"""Reservation traces: a hand-worked golden trace and brute-force checks on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from logtrail.operators import reservations as rv
from logtrail.plans import reservations as plans
from tests.conftest import normalized_rows

UTC = dt.timezone.utc


def _rec(rid, t, msg, **extra):
    r = {"reservationId": rid, "system": "core", "component": "flow", "time": t, "traceToken": f"tok-{rid}",
         "msg": msg}
    r.update(extra)
    return r


# Made-up trace of two reservations shaped like a pasted support payload.
GOLDEN_A = [
    _rec("A", "2024-07-09T00:06:05.095Z", "reservation persisted"),
    _rec("A", "2024-07-09T00:06:05.112Z", "reservation upserted"),
    _rec("A", "2024-07-09T00:06:05.122Z", "tracking recorded", publisherCode="P1"),
    _rec("A", "2024-07-09T00:06:05.122Z", "reservation event published", publisherCode="P1", subscriberCodes=["s1"]),
    _rec("A", "2024-07-09T00:06:06.407Z", "delivered reservation", subscriberCode="s1"),
    _rec("A", "2024-07-09T00:06:06.417Z", "POST /reservations 200 696.094303", subscriberCode="s1"),
]
GOLDEN_B = [
    _rec("B", "2024-07-09T01:37:16.134Z", "reservation persisted"),
    _rec("B", "2024-07-09T01:37:16.147Z", "reservation upserted"),
    _rec("B", "2024-07-09T01:37:16.154Z", "tracking recorded", publisherCode="P2"),
    _rec("B", "2024-07-09T01:37:16.154Z", "reservation event published", publisherCode="P2", subscriberCodes=["s3", "s4"]),
    _rec("B", "2024-07-09T01:37:25.213Z", "delivered reservation", subscriberCode="s3", statusCode=200),
    _rec("B", "2024-07-09T01:37:25.223Z", "POST /reservations 200 2965.766002", subscriberCode="s3", statusCode=200),
    _rec("B", "2024-07-09T01:37:56.709Z", "POST /reservations 500 10071.976669", subscriberCode="s4", statusCode=500),
    _rec("B", "2024-07-09T01:38:25.575Z", "delivered reservation", subscriberCode="s4", statusCode=200),
    _rec("B", "2024-07-09T01:38:25.584Z", "POST /reservations 200 2965.766002", subscriberCode="s4", statusCode="200"),
]


def _golden_payloads(spark):
    text_a = json.dumps(GOLDEN_A, indent=2)
    # The sixth record of the first payload carries a doubled comma, as pasted.
    text_a = text_a.replace('"msg": "POST /reservations 200 696.094303",', '"msg": "POST /reservations 200 696.094303",,')
    assert ",," in text_a
    when = dt.datetime(2024, 7, 10, tzinfo=UTC)
    rows = [
        (1, when, "chat", text_a),
        (2, when, "chat", json.dumps(GOLDEN_B, indent=2)),
        (3, when, "chat", None),
        (4, when, "chat", "   "),
        (5, when, "chat", '[{"reservationId": "C"'),
        (6, when, "chat", "[]"),
        # A re-paste of reservation B's first record: counts once.
        (7, when, "chat", json.dumps(GOLDEN_B[:1])),
        (8, when, "chat", json.dumps([_rec("D", "2024-07-09T02:00:00.000Z", "reservation persisted")])),
    ]
    return spark.createDataFrame(rows, "payload_id long, received_at timestamp, source string, payload string")


def test_golden_trace(spark):
    payloads = _golden_payloads(spark)
    exploded = rv.explode_payloads(payloads)
    by_payload = {}
    for r in exploded.collect():
        by_payload.setdefault(r.payload_id, []).append(r)
    assert len(by_payload[1]) == 6 and not by_payload[1][0].parse_error
    for pid in (3, 4, 5):
        assert [(r.seq, r.parse_error) for r in by_payload[pid]] == [(None, True)]
    assert [(r.seq, r.parse_error) for r in by_payload[6]] == [(None, False)]
    assert by_payload[2][8].statusCode == 200

    status = {r.payload_id: (r.status, r.n_records) for r in rv.payload_status(payloads).collect()}
    assert status == {1: ("repaired", 6), 2: ("ok", 9), 3: ("null", None), 4: ("empty", None),
                      5: ("invalid", None), 6: ("ok", 0), 7: ("ok", 1), 8: ("ok", 1)}

    records = rv.trace_records(exploded)
    timeline = rv.reservation_timeline(records)
    steps = {r.reservationId: r.n for r in timeline.groupBy("reservationId").count().withColumnRenamed("count", "n").collect()}
    assert steps == {"A": 6, "B": 9, "D": 1}

    out = {(r.reservationId, r.subscriberCode): r for r in rv.delivery_outcomes(records).collect()}
    assert set(out) == {("A", "s1"), ("B", "s3"), ("B", "s4")}
    assert (out["A", "s1"].attempts, out["A", "s1"].failures, out["A", "s1"].last_status) == (1, 0, 200)
    assert out["A", "s1"].delay_ms == 1285 and out["A", "s1"].outcome == "delivered"
    assert out["A", "s1"].last_response_ms == Decimal("696.094303")
    assert out["B", "s3"].delay_ms == 9059 and out["B", "s3"].outcome == "delivered"
    assert (out["B", "s4"].attempts, out["B", "s4"].failures, out["B", "s4"].delay_ms) == (2, 1, 69421)
    assert out["B", "s4"].outcome == "delivered_after_retry"

    explained = {r.reservationId: r for r in rv.explain_reservations(timeline, rv.delivery_outcomes(records)).collect()}
    assert explained["A"].verdict == "delivered" and explained["B"].verdict == "delivered"
    assert explained["D"].verdict == "not_published"
    assert explained["A"].steps.split("\n")[0] == "1. reservation persisted"
    assert explained["B"].steps.endswith("9. POST /reservations 200 2965.766002")

    kinds = rv.profile_payloads(exploded).filter("payload_id = 2 AND facet = 'message_kind'").collect()
    assert {r.value: r.n_rows for r in kinds} == {
        "reservation persisted": 1, "reservation upserted": 1, "tracking recorded": 1,
        "reservation event published": 1, "delivered reservation": 2, "POST /reservations": 3,
    }


def test_questions_name_known_and_unknown_ids(spark):
    records = rv.trace_records(rv.explode_payloads(_golden_payloads(spark)))
    # Made-up chat turns asking about reservations.
    messages = spark.createDataFrame(
        [(1, 0, "user", "Where is #A? And #A again, and #ZZ-9."), (1, 1, "assistant", "#B"), (2, 0, "user", None)],
        "conv_id long, pos long, role string, content string",
    )
    rows = rv.lookup_reservations(messages, records).collect()
    assert sum(1 for r in rows if r.reservation_id == "A") == 6
    unknown = [r for r in rows if r.reservation_id == "ZZ-9"]
    assert len(unknown) == 1 and not unknown[0].found and unknown[0].payload_id is None
    timeline = rv.reservation_timeline(records)
    answers = {r.reservation_id: r.verdict for r in rv.answer_questions(
        messages, rv.explain_reservations(timeline, rv.delivery_outcomes(records))).collect()}
    assert answers == {"A": "delivered", "ZZ-9": "unknown"}


# Brute force over the test tables: Python json and re on every payload.

_REPAIR = re.compile(rv.DOUBLED_COMMA_PATTERN)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _ts(v):
    if not isinstance(v, str) or not re.match(r"^\s*\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC).replace(tzinfo=None)


def _status(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def brute_explode(rows):
    out = []
    for pid, payload in rows:
        arr = None
        if payload is not None:
            try:
                arr = json.loads(_REPAIR.sub(lambda m: m.group(1) or "", payload))
            except ValueError:
                arr = None
        if not isinstance(arr, list):
            out.append((pid, None) + (None,) * 12 + (True,))
            continue
        if not arr:
            out.append((pid, None) + (None,) * 12 + (False,))
        for i, e in enumerate(arr):
            e = e if isinstance(e, dict) else {}
            subs = e.get("subscriberCodes")
            subs = tuple(_text(x) for x in subs) if isinstance(subs, list) else None
            out.append((pid, i, _text(e.get("reservationId")), _text(e.get("system")), _text(e.get("component")),
                        _text(e.get("publisherCode")), _text(e.get("publisherHotelCode")), subs,
                        _text(e.get("subscriberCode")), _text(e.get("subscriberHotelCode")),
                        _status(e.get("statusCode")), _ts(e.get("time")), _text(e.get("traceToken")),
                        _text(e.get("msg")), False))
    return out


def test_explode_equals_brute_force(spark, sf01):
    payloads = spark.read.parquet(f"{sf01}/reservation_payloads.parquet")
    want = brute_explode([(r.payload_id, r.payload) for r in payloads.collect()])
    got = rv.explode_payloads(payloads).collect()
    assert normalized_rows(got) == normalized_rows(want)


def brute_outcomes(records):
    recs = {}
    for r in records:
        if r[14] or r[2] is None:
            continue
        key = r[2:14]
        if key not in recs or (r[0], r[1]) < recs[key][:2]:
            recs[key] = (r[0], r[1]) + key
    access = re.compile(rv.ACCESS_LINE_PATTERN)
    pairs = {}
    for r in recs.values():
        pid, seq, rid, subs, t = r[0], r[1], r[2], r[7], r[11]
        for code in subs or ():
            if code:
                p = pairs.setdefault((rid, code), {"pub": [], "att": [], "dlv": []})
                p["pub"].append(t)
    for r in recs.values():
        pid, seq, rid, sub, t, msg = r[0], r[1], r[2], r[8], r[11], r[13]
        if (rid, sub) not in pairs:
            continue
        m = access.match(msg or "")
        if m and msg == m.group(0):
            key = (t is not None, t or dt.datetime.min, pid, seq)
            pairs[rid, sub]["att"].append((key, int(m.group(3)), round(float(m.group(4)), 6)))
        if msg == "delivered reservation" and t is not None:
            pairs[rid, sub]["dlv"].append(t)
    out = []
    for (rid, sub), p in pairs.items():
        pubs = [t for t in p["pub"] if t is not None]
        published = min(pubs) if pubs else None
        delivered = min(p["dlv"]) if p["dlv"] else None
        att = sorted(p["att"])
        fails = sum(1 for a in att if not 200 <= a[1] <= 299)
        last = att[-1] if att else None
        if not att:
            outcome = "not_attempted"
        elif not 200 <= last[1] <= 299:
            outcome = "failed"
        elif fails:
            outcome = "delivered_after_retry"
        else:
            outcome = "delivered"
        delay = None
        if published and delivered:
            delay = int((delivered - published) / dt.timedelta(microseconds=1) / 1000)
        out.append((rid, sub, len(att), fails, last[1] if last else None, last[2] if last else None,
                    published, delivered, delay, outcome))
    return out


def test_delivery_outcomes_equal_brute_force(spark, sf01):
    payloads = spark.read.parquet(f"{sf01}/reservation_payloads.parquet")
    want = brute_outcomes(brute_explode([(r.payload_id, r.payload) for r in payloads.collect()]))
    got = plans.delivery_outcomes(spark, sf01).collect()
    assert normalized_rows(got) == normalized_rows(want)


@pytest.mark.parametrize("name", ["subscriber_delivery_summary", "publisher_delivery_summary", "stuck_deliveries",
                                  "reservation_verdict_daily", "reservation_latency", "shared_trace_tokens",
                                  "lookup_reservations", "answer_reservation_questions", "profile_trace_payloads"])
def test_jobs_run(spark, sf01, name):
    df = getattr(plans, name)(spark, sf01)
    assert df.count() > 0


def test_percentiles_are_nearest_rank_for_small_groups(spark):
    rows = [("s", float(v)) for v in range(1, 11)] + [("t", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.p50, r.p95, r.p99) for r in rv.latency_percentiles(df, "k", "v", "n").collect()}
    assert got == {"s": (10, 5.0, 10.0, 10.0), "t": (1, 5.0, 5.0, 5.0)}


def test_retry_effectiveness_golden(spark):
    records = rv.trace_records(rv.explode_payloads(_golden_payloads(spark)))
    got = {r.subscriberCode: (r.n_attempted_pairs, r.n_first_failed, r.n_recovered, r.recovery_rate)
           for r in rv.retry_effectiveness(records).collect()}
    assert got == {"s1": (1, 0, 0, None), "s3": (1, 0, 0, None), "s4": (1, 1, 1, 1.0)}


def test_timeline_numbering_across_slices_equals_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    base = dt.datetime(2024, 7, 9, 0, 0)
    # Made-up records: one busy reservation over many seconds, with equal times and null times.
    rows = []
    for i in range(60):
        t = None if i % 13 == 0 else base + dt.timedelta(milliseconds=370 * (i // 2))
        rows.append(("HOT", t, "s", "c", f"m{i}", None, 1 + i % 3, i))
    rows += [("COLD", base, "s", "c", "only", None, 9, 0)]
    schema = ("reservationId string, time timestamp, system string, component string, msg string, "
              "subscriberCode string, payload_id long, seq int")
    records = spark.createDataFrame(rows, schema)
    got = rv.reservation_timeline(records)
    w = Window.partitionBy("reservationId").orderBy(F.col("time").asc_nulls_last(), "payload_id", "seq")
    want = records.select("reservationId", F.row_number().over(w).cast("int").alias("step"), "time", "system",
                          "component", "msg", "subscriberCode", "payload_id", "seq")
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
