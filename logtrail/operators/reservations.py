"""Reservation delivery traces: parse pasted payloads, rebuild timelines and outcomes.

A payload is a JSON array of trace records. A reservation is persisted,
upserted, tracked and published (a record with ``subscriberCodes``) to its
subscribers; each subscriber gets delivery attempts (HTTP access lines
``POST /reservations <status> <ms>``) and ``delivered reservation`` records.

Records repeated across payloads count once (at their least payload_id, seq).
Every per-pair and per-reservation result is one grouped aggregation keyed by
reservation (and subscriber), so hot subscribers only matter where the result
is grouped by subscriber, and there partial aggregation absorbs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrail.functions.numbering import number_within
from logtrail.functions.text import iso_timestamp, json_array, whole_ms_between

# Repair of doubled commas: keep JSON strings (group 1) as they are, delete a
# comma that is followed, after optional white space, by another comma.
DOUBLED_COMMA_PATTERN = r'("(?:[^"\\]++|\\.)*+")|,(?=\s*,)'

# Record fields in output order.
RECORD_FIELDS = (
    "reservationId", "system", "component", "publisherCode", "publisherHotelCode",
    "subscriberCodes", "subscriberCode", "subscriberHotelCode", "statusCode", "time",
    "traceToken", "msg",
)
_RAW_SCHEMA = ", ".join(
    f"{f} array<string>" if f == "subscriberCodes" else f"{f} string" for f in RECORD_FIELDS
)

DELIVERED_MSG = "delivered reservation"
# A whole access line: method, path, three-digit status, response time in ms.
ACCESS_LINE_PATTERN = r"^([A-Z]+) (/\S*) ([0-9]{3}) ([0-9]+(?:\.[0-9]+)?)$"
RESERVATION_REF_PATTERN = r"#([A-Za-z0-9_-]+)"

OUTCOMES = ("delivered", "delivered_after_retry", "failed", "not_attempted")


def repair_payload(payload: Column) -> Column:
    return F.regexp_replace(payload, DOUBLED_COMMA_PATTERN, "$1")


def _as_array(text: Column) -> Column:
    return F.from_json(json_array(text), "array<string>")


def _records(text: Column) -> Column:
    # Elements lose their quotes when read as text, so their kinds are read
    # beside them: a string is no record, even if it holds one.
    none = F.from_json(F.lit("[]"), "array<variant>")
    kinds = F.coalesce(F.from_json(text, "array<variant>"), none)
    return F.zip_with(
        _as_array(text), kinds,
        lambda e, kind: F.when(~F.coalesce(F.schema_of_variant(kind) == "STRING", F.lit(False)), F.from_json(e, _RAW_SCHEMA)),
    )


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per trace record, with its 0-based position ``seq``.

    Unreadable payloads (null, empty, broken even after repair, or not an
    array) give one row with null fields and ``parse_error`` true; an empty
    array gives one such row with ``parse_error`` false.

    Each element is parsed once into the full record struct inside the array
    (``zip_with``), so the fields are read after the explode from one parse
    rather than by one JSON parse per field. An element that is not an object
    has all fields null.
    """
    recs = _records(repair_payload(F.col("payload")))
    exploded = payloads.select("payload_id", recs.alias("recs")).select(
        "payload_id",
        F.col("recs").isNull().alias("parse_error"),
        F.posexplode_outer("recs").alias("seq", "rec"),
    )
    fields = []
    for f in RECORD_FIELDS:
        c = F.col("rec").getField(f)
        if f == "statusCode":
            c = c.try_cast("int")
        elif f == "time":
            c = iso_timestamp(c)
        fields.append(c.alias(f))
    return exploded.select(
        "payload_id", F.col("seq").cast("int").alias("seq"), *fields, "parse_error"
    )


def payload_status(payloads: DataFrame) -> DataFrame:
    """Per payload: ``null``, ``empty``, ``ok``, ``repaired`` or ``invalid``, with sizes."""
    p = F.col("payload")
    as_is = _as_array(p)
    repaired = _as_array(repair_payload(p))
    status = (
        F.when(p.isNull(), "null")
        .when(p.rlike(r"^\s*$"), "empty")
        .when(as_is.isNotNull(), "ok")
        .when(repaired.isNotNull(), "repaired")
        .otherwise("invalid")
    )
    n_records = F.when(as_is.isNotNull(), F.size(as_is)).otherwise(F.size(repaired))
    df = payloads.select("payload_id", "received_at", status.alias("status"), n_records.alias("n"), p)
    return df.select(
        "payload_id",
        "received_at",
        "status",
        F.when(F.col("status").isin("ok", "repaired"), F.col("n")).cast("int").alias("n_records"),
        F.char_length("payload").cast("int").alias("n_chars"),
    )


def trace_records(exploded: DataFrame) -> DataFrame:
    """Readable records with a reservation id, each distinct record once.

    Records equal in all twelve fields (a reservation re-pasted in a later
    payload) collapse to their least (payload_id, seq).
    """
    # A record with a reservation id always comes from a readable payload;
    # testing the id alone keeps the parse from being evaluated twice.
    ok = exploded.filter(F.col("reservationId").isNotNull())
    grouped = ok.groupBy(*RECORD_FIELDS).agg(F.min(F.struct("payload_id", "seq")).alias("at"))
    return grouped.select(F.col("at.payload_id").alias("payload_id"), F.col("at.seq").alias("seq"), *RECORD_FIELDS)


def access_lines(records: DataFrame) -> DataFrame:
    """Typed HTTP access lines: method, path, status and response time."""
    msg = F.col("msg")
    lines = records.filter(msg.rlike(ACCESS_LINE_PATTERN))
    return lines.select(
        "payload_id", "seq", "reservationId", "subscriberCode", "time",
        F.regexp_extract(msg, ACCESS_LINE_PATTERN, 1).alias("method"),
        F.regexp_extract(msg, ACCESS_LINE_PATTERN, 2).alias("path"),
        F.regexp_extract(msg, ACCESS_LINE_PATTERN, 3).cast("int").alias("status"),
        F.regexp_extract(msg, ACCESS_LINE_PATTERN, 4).try_cast("decimal(18,6)").alias("response_ms"),
        F.col("statusCode").alias("status_field"),
    )


def message_kind(msg: Column) -> Column:
    """The message, with access lines folded to ``<METHOD> <path>``."""
    folded = F.concat_ws(
        " ", F.regexp_extract(msg, ACCESS_LINE_PATTERN, 1), F.regexp_extract(msg, ACCESS_LINE_PATTERN, 2)
    )
    return F.when(msg.rlike(ACCESS_LINE_PATTERN), folded).otherwise(msg)


def profile_payloads(exploded: DataFrame) -> DataFrame:
    """Per payload, facet and value: how many records have that value."""
    ok = exploded.filter(~F.col("parse_error") & F.col("seq").isNotNull())
    facets = [
        F.struct(F.lit("reservation").alias("facet"), F.col("reservationId").alias("value")),
        F.struct(F.lit("system").alias("facet"), F.col("system").alias("value")),
        F.struct(F.lit("component").alias("facet"), F.col("component").alias("value")),
        F.struct(F.lit("message_kind").alias("facet"), message_kind(F.col("msg")).alias("value")),
    ] + [
        F.struct(F.lit("field").alias("facet"), F.when(F.col(f).isNotNull(), F.lit(f)).alias("value"))
        for f in RECORD_FIELDS
    ]
    rows = ok.select("payload_id", F.explode(F.array(*facets)).alias("f")).select(
        "payload_id", "f.facet", "f.value"
    )
    return rows.filter(F.col("value").isNotNull()).groupBy("payload_id", "facet", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _ordered(time: Column, nulls_last: bool = True) -> Column:
    # (time, payload_id, seq) ordering key with nulls first or last.
    flag = time.isNull() if nulls_last else time.isNotNull()
    return F.struct(flag.alias("f"), time.alias("t"), F.col("payload_id").alias("p"), F.col("seq").alias("s"))


# Width of the time slices that split one reservation's records for numbering.
TIMELINE_SLICE_SECONDS = 1


def reservation_timeline(records: DataFrame) -> DataFrame:
    """Number each reservation's records 1, 2, ... by time (nulls last), payload_id, seq.

    Records are numbered inside (reservation, one-second slice) and shifted
    by the number of records in the reservation's earlier slices, taken from
    a one-row-per-slice summary: a reservation with a very large share of all
    records is numbered by many tasks, not one. Null times form the last slice.
    """
    t = F.col("time")
    slice_us = TIMELINE_SLICE_SECONDS * 1_000_000
    last_slice = F.lit(2**62).cast("long")
    slice_of = F.when(t.isNull(), last_slice).otherwise(F.floor(F.unix_micros(t) / F.lit(slice_us))).cast("long")
    cols = ["time", "system", "component", "msg", "subscriberCode", "payload_id", "seq"]
    numbered = number_within(
        records.select("reservationId", *cols), "reservationId", slice_of,
        [t.asc_nulls_last(), F.col("payload_id"), F.col("seq")], "step",
    )
    return numbered.select("reservationId", F.col("step").cast("int").alias("step"), *cols)


def _publish_entries(records: DataFrame) -> DataFrame:
    pub = records.filter(F.col("subscriberCodes").isNotNull()).select(
        "reservationId", "publisherCode", "time", "payload_id", "seq",
        F.explode("subscriberCodes").alias("subscriberCode"),
    )
    return pub.filter(F.col("subscriberCode").isNotNull() & (F.col("subscriberCode") != ""))


def subscriber_fanout(records: DataFrame) -> DataFrame:
    """Each (reservation, subscriber) published to, with the first publish time and publisher."""
    return _publish_entries(records).groupBy("reservationId", "subscriberCode").agg(
        F.min("time").alias("published_at"),
        F.min_by("publisherCode", _ordered(F.col("time"))).alias("publisherCode"),
    ).select("reservationId", "subscriberCode", "publisherCode", "published_at")


_ENTRY = "struct<kind:string,sub:string,publisherCode:string,status:int,ms:decimal(18,6)>"


def _entry(kind: str, sub: Column, publisher: Column, status: Column, ms: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), sub.alias("sub"), publisher.cast("string").alias("publisherCode"),
        status.cast("int").alias("status"), ms.cast("decimal(18,6)").alias("ms"),
    )


def _pair_entries(records: DataFrame, *others: Column) -> DataFrame:
    """Every record's contributions to (reservation, subscriber) pairs, in one pass.

    A publish record contributes one ``publish`` entry per non-empty code, an
    access line an ``attempt`` and a delivery record a ``delivery`` entry for
    its own subscriberCode.
    """
    msg = F.col("msg")
    none_int, none_ms = F.lit(None).cast("int"), F.lit(None).cast("decimal(18,6)")
    codes = F.filter(F.col("subscriberCodes"), lambda c: c.isNotNull() & (c != ""))
    pub = F.transform(codes, lambda c: _entry("publish", c, F.col("publisherCode"), none_int, none_ms))
    att = _entry(
        "attempt", F.col("subscriberCode"), F.lit(None),
        F.regexp_extract(msg, ACCESS_LINE_PATTERN, 3).cast("int"),
        F.regexp_extract(msg, ACCESS_LINE_PATTERN, 4).try_cast("decimal(18,6)"),
    )
    dlv = _entry("delivery", F.col("subscriberCode"), F.lit(None), none_int, none_ms)
    empty = F.array().cast(f"array<{_ENTRY}>")
    entries = F.concat(
        F.coalesce(pub, empty),
        F.when(msg.rlike(ACCESS_LINE_PATTERN), F.array(att)).otherwise(empty),
        F.when(msg == DELIVERED_MSG, F.array(dlv)).otherwise(empty),
    )
    return records.select("reservationId", "time", "payload_id", "seq", *others, F.explode(entries).alias("e")).select(
        "*",
        F.col("e.sub").alias("subscriberCode"),
        F.col("e.kind").alias("kind"),
        F.col("e.publisherCode").alias("publisherCode"),
        F.col("e.status").alias("status"),
        F.col("e.ms").alias("response_ms"),
    )


def delivery_outcomes(records: DataFrame, with_publisher: bool = False) -> DataFrame:
    """Per published (reservation, subscriber): attempts, failures, last attempt, delay, outcome.

    Publish entries, access lines and delivery records are produced in one
    pass over the records and aggregated in one grouping per pair, instead of
    being computed separately and joined pair-wise.
    """
    kind, status = F.col("kind"), F.col("status")
    is_att = kind == "attempt"
    ok = status.between(200, 299)
    last = F.max(
        F.when(is_att, F.struct(_ordered(F.col("time"), nulls_last=False).alias("o"), status.alias("st"),
                                 F.col("response_ms").alias("ms")))
    )
    agg = _pair_entries(records).groupBy("reservationId", "subscriberCode").agg(
        F.max(kind == "publish").alias("published"),
        F.min(F.when(kind == "publish", F.col("time"))).alias("published_at"),
        F.min_by(F.when(kind == "publish", F.col("publisherCode")),
                 F.when(kind == "publish", _ordered(F.col("time")))).alias("publisherCode"),
        F.count_if(is_att).alias("attempts"),
        F.count_if(is_att & ~ok).alias("failures"),
        last.alias("last"),
        F.min(F.when(kind == "delivery", F.col("time"))).alias("delivered_at"),
    )
    return _outcomes(agg, ["publisherCode"] if with_publisher else [])


def _outcomes(pairs: DataFrame, others: list[str]) -> DataFrame:
    """Delay and outcome of each published pair, from what was gathered about it."""
    last_ok = F.col("last.st").between(200, 299)
    outcome = (
        F.when(F.col("attempts") == 0, "not_attempted")
        .when(~last_ok | F.col("last.st").isNull(), "failed")
        .when(F.col("failures") > 0, "delivered_after_retry")
        .otherwise("delivered")
    )
    return pairs.filter("published").select(
        "reservationId", "subscriberCode", "attempts", "failures",
        F.col("last.st").alias("last_status"), F.col("last.ms").alias("last_response_ms"),
        "published_at", "delivered_at",
        whole_ms_between(F.col("published_at"), F.col("delivered_at")).alias("delay_ms"),
        outcome.alias("outcome"),
        *others,
    )


def outcomes_of_pasted_records(exploded: DataFrame) -> DataFrame:
    """Delivery outcomes straight from exploded payloads, in one grouping, which also runs on a stream.

    A record that is pasted again brings its attempts again, so a pair gathers them as a set:
    each with a hash of its record, which tells copies from other attempts, and its place.
    """
    kind = F.col("kind")
    attempt = F.struct(
        "record", _ordered(F.col("time"), nulls_last=False).alias("o"), F.col("status").alias("st"), F.col("response_ms").alias("ms")
    )
    records = exploded.filter(F.col("reservationId").isNotNull())
    pairs = _pair_entries(records, F.xxhash64(*RECORD_FIELDS).alias("record")).groupBy("reservationId", "subscriberCode").agg(
        F.max(kind == "publish").alias("published"),
        F.min(F.when(kind == "publish", F.col("time"))).alias("published_at"),
        F.min(F.when(kind == "delivery", F.col("time"))).alias("delivered_at"),
        F.sort_array(F.collect_set(F.when(kind == "attempt", attempt))).alias("pasted"),
    )
    first = F.filter("pasted", lambda a, i: (i == 0) | (a["record"] != F.get(F.col("pasted"), i - 1)["record"]))
    return _outcomes(
        pairs.withColumn("tried", first).withColumns({
            "attempts": F.size("tried").cast("long"),
            "failures": F.size(F.filter("tried", lambda a: ~a["st"].between(200, 299))).cast("long"),
            "last": F.array_max(F.transform("tried", lambda a: F.struct(a["o"].alias("o"), a["st"].alias("st"), a["ms"].alias("ms")))),
        }),
        [],
    )


def _verdict(n_pairs: Column, n_delivered: Column) -> Column:
    return (
        F.when(n_pairs == 0, "not_published")
        .when(n_delivered == n_pairs, "delivered")
        .when(n_delivered == 0, "undelivered")
        .otherwise("partial")
    )


def _succeeded(outcome: Column) -> Column:
    return outcome.isin("delivered", "delivered_after_retry")


def explain_reservations(timeline: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per reservation: numbered steps as text and an overall delivery verdict."""
    steps = timeline.groupBy("reservationId").agg(
        F.count(F.lit(1)).cast("int").alias("n_steps"),
        F.array_sort(F.collect_list(F.struct("step", "msg"))).alias("s"),
        F.min("time").alias("first_time"),
    )
    text = F.array_join(
        F.transform("s", lambda x: F.concat(x["step"].cast("string"), F.lit(". "), F.coalesce(x["msg"], F.lit("null")))),
        "\n",
    )
    pairs = outcomes.groupBy("reservationId").agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.count_if(_succeeded(F.col("outcome"))).alias("n_delivered"),
    )
    out = steps.join(pairs, "reservationId", "left").select(
        "reservationId", "n_steps", text.alias("steps"),
        F.coalesce("n_subscribers", F.lit(0)).alias("n_subscribers"),
        F.coalesce("n_delivered", F.lit(0)).alias("n_delivered"),
        "first_time",
    )
    return out.withColumn("verdict", _verdict(F.col("n_subscribers"), F.col("n_delivered")))


def shared_trace_tokens(records: DataFrame) -> DataFrame:
    """Trace tokens used by two or more reservations."""
    agg = records.filter(F.col("traceToken").isNotNull()).groupBy("traceToken").agg(
        F.count_distinct("reservationId").alias("n_reservations"),
        F.sort_array(F.collect_set("reservationId")).alias("reservation_ids"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return agg.filter(F.col("n_reservations") >= 2)


def question_ids(messages: DataFrame) -> DataFrame:
    """(conv_id, pos, reservation_id) for every ``#id`` named in a distinct user message."""
    q = messages.filter((F.col("role") == "user") & F.col("content").isNotNull()).dropDuplicates(
        ["conv_id", "pos"]
    )
    ids = F.array_distinct(F.regexp_extract_all(F.col("content"), F.lit(RESERVATION_REF_PATTERN), 1))
    return q.select("conv_id", "pos", F.explode(ids).alias("reservation_id"))


def lookup_reservations(messages: DataFrame, records: DataFrame) -> DataFrame:
    """For each question and id named: that reservation's records, or one empty row."""
    ids = question_ids(messages).alias("q")
    r = records.alias("r")
    joined = ids.join(r, F.col("q.reservation_id") == F.col("r.reservationId"), "left")
    return joined.select(
        "q.conv_id", "q.pos", "q.reservation_id",
        F.col("r.reservationId").isNotNull().alias("found"),
        "r.payload_id", "r.seq", "r.time", "r.msg", "r.subscriberCode",
    )


def ground_questions(messages: DataFrame, records: DataFrame) -> DataFrame:
    """The model's input for each question that names reservations: its conversation so far, with their records.

    ``messages`` holds each message once. The records stand, as one JSON array ordered by
    reservation and time, in a user message of their own before the first one of the user.
    Each reservation is written once, however many questions name it. Returns conv_id, pos,
    reservation_ids, unknown_ids (those without records), n_records, n_messages and messages.
    """
    ids = question_ids(messages)
    iso = F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("time")
    line = F.to_json(F.struct(*(iso if f == "time" else f for f in RECORD_FIELDS)))
    wanted = records.join(ids.select(F.col("reservation_id").alias("reservationId")), "reservationId", "left_semi")
    traces = wanted.groupBy(F.col("reservationId").alias("reservation_id")).agg(
        F.array_sort(F.collect_list(F.struct(_ordered(F.col("time")).alias("at"), line.alias("line")))).alias("lines")
    ).select("reservation_id", F.size("lines").alias("n"), F.array_join("lines.line", ",").alias("text"))
    found = ids.join(traces, "reservation_id", "left").groupBy("conv_id", "pos").agg(
        F.array_sort(F.collect_list(F.struct("reservation_id", "n", "text"))).alias("named")
    )
    known = F.filter("named", lambda r: r["n"].isNotNull())
    logs = F.concat(F.lit("["), F.array_join(F.transform(known, lambda r: r["text"]), ","), F.lit("]"))

    histories = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("pos", "role", "content"))).alias("all"))
    first = F.array_min(F.transform(F.filter("all", lambda m: m["role"] == "user"), lambda m: m["pos"]))

    def spoken(keep) -> Column:
        return F.transform(F.filter("all", keep), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))

    added = F.array(F.struct(F.lit("user").alias("role"), logs.alias("content")))
    said = F.concat(spoken(lambda m: m["pos"] < first), added, spoken(lambda m: (m["pos"] >= first) & (m["pos"] <= F.col("pos"))))
    return found.join(histories, "conv_id").select(
        "conv_id",
        "pos",
        F.col("named.reservation_id").alias("reservation_ids"),
        F.transform(F.filter("named", lambda r: r["n"].isNull()), lambda r: r["reservation_id"]).alias("unknown_ids"),
        F.aggregate(known, F.lit(0).cast("long"), lambda total, r: total + r["n"]).alias("n_records"),
        said.alias("messages"),
    ).select("conv_id", "pos", "reservation_ids", "unknown_ids", "n_records", F.size("messages").cast("long").alias("n_messages"), "messages")


def complete_expectations(requests: DataFrame, explained: DataFrame) -> DataFrame:
    """Evaluation requests, with the truth from the traces where a question about reservations lacks an answer.

    The last user message of a request counts. ``origin`` is given (an answer was stored),
    traces (made from ``explained``, one entry for each reservation named) or none.
    """
    asked = F.element_at(F.filter("request.messages", lambda m: m["role"] == "user"), -1)["content"]
    named = F.array_sort(F.array_distinct(F.regexp_extract_all(asked, F.lit(RESERVATION_REF_PATTERN), F.lit(1))))
    found = requests.withColumn("reservation_ids", F.coalesce(named, F.array().cast("array<string>")))
    open_ = found.filter(F.col("expected_response").isNull()).select("request_id", F.explode("reservation_ids").alias("reservationId"))
    known = F.concat(F.lit(": "), F.col("verdict"), F.lit("\n"), F.col("steps"))
    entry = F.concat(F.lit("#"), F.col("reservationId"), F.coalesce(known, F.lit(": unknown")))
    truth = open_.join(explained.select("reservationId", "verdict", "steps"), "reservationId", "left").groupBy("request_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("reservationId", entry.alias("entry")))).getField("entry"), "\n").alias("truth")
    )
    given = F.col("expected_response").isNotNull()
    origin = F.when(given, "given").when(F.size("reservation_ids") > 0, "traces").otherwise("none")
    return found.join(truth, "request_id", "left").select(
        "request_id", "request", "created_at", "reservation_ids", origin.alias("origin"),
        F.coalesce("expected_response", "truth").alias("expected_response"),
    )


def answer_questions(messages: DataFrame, explained: DataFrame) -> DataFrame:
    """Verdict and steps for every id named in a question; ``unknown`` without records."""
    ids = question_ids(messages).alias("q")
    e = explained.alias("e")
    joined = ids.join(e, F.col("q.reservation_id") == F.col("e.reservationId"), "left")
    return joined.select(
        "q.conv_id", "q.pos", "q.reservation_id",
        F.coalesce(F.col("e.verdict"), F.lit("unknown")).alias("verdict"),
        "e.n_steps", "e.steps",
    )


def subscriber_summary(outcomes: DataFrame) -> DataFrame:
    """Per subscriber: pairs by outcome, success rate and mean delivery delay."""
    o = F.col("outcome")
    agg = outcomes.groupBy("subscriberCode").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *[F.count_if(o == name).alias(name) for name in OUTCOMES],
        F.avg("delay_ms").alias("avg_delay_ms"),
    )
    rate = (F.col("delivered") + F.col("delivered_after_retry")) / F.col("n_pairs")
    return agg.select(
        "subscriberCode", "n_pairs", *OUTCOMES, rate.cast("double").alias("success_rate"), "avg_delay_ms"
    )


def publisher_summary(outcomes_with_publisher: DataFrame) -> DataFrame:
    """Per publisher: reservations, pairs owed, succeeded, failed and success rate."""
    o = F.col("outcome")
    agg = outcomes_with_publisher.groupBy("publisherCode").agg(
        F.count_distinct("reservationId").alias("n_reservations"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(_succeeded(o)).alias("n_succeeded"),
        F.count_if(o == "failed").alias("n_failed"),
    )
    return agg.withColumn("success_rate", (F.col("n_succeeded") / F.col("n_pairs")).cast("double"))


def stuck_deliveries(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs that never succeeded, with hours waited up to the latest record time.

    The latest time is a scalar subquery, evaluated once and inlined, not a join.
    """
    as_of = records.agg(F.max("time")).scalar()
    stuck = outcomes.filter(F.col("outcome").isin("failed", "not_attempted"))
    waited = (F.unix_micros(as_of) - F.unix_micros(F.col("published_at"))).cast("double") / F.lit(3_600_000_000.0)
    return stuck.select(
        "reservationId", "subscriberCode", "outcome", "published_at", "last_status", "attempts",
        waited.alias("waiting_hours"),
    )


def verdict_daily(explained: DataFrame) -> DataFrame:
    """Reservations per day (of their first record time) and verdict."""
    return explained.groupBy(F.to_date("first_time").alias("day"), "verdict").agg(
        F.count(F.lit(1)).alias("n_reservations")
    )


def reservation_latency(timeline: DataFrame, outcomes: DataFrame) -> DataFrame:
    """From a reservation's first record to its last successful delivery."""
    first = timeline.groupBy("reservationId").agg(F.min("time").alias("first_time"))
    delivered = outcomes.filter(F.col("delivered_at").isNotNull()).groupBy("reservationId").agg(
        F.max("delivered_at").alias("last_delivered_at"),
        F.count(F.lit(1)).alias("n_delivered_pairs"),
    )
    j = first.join(delivered, "reservationId", "inner")
    return j.select(
        "reservationId", "first_time", "last_delivered_at",
        whole_ms_between(F.col("first_time"), F.col("last_delivered_at")).alias("end_to_end_ms"),
        "n_delivered_pairs",
    )


PERCENTILE_ACCURACY = 10_000


def latency_percentiles(values: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    """Per key: exact count and approximate p50, p95 and p99 of ``value``.

    ``percentile_approx`` keeps a mergeable quantile summary per group (relative
    rank error 1/accuracy), so a hot key costs one sketch, not a sort of its values.
    """
    v = F.col(value).cast("double")
    agg = values.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(v, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        key, count_name, F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
    )


def retry_effectiveness(records: DataFrame) -> DataFrame:
    """Per subscriber: pairs whose first delivery attempt failed, and how many recovered.

    A pair recovered when its last attempt succeeded. The first and last
    attempts are taken in (time nulls first, payload_id, seq) order, as for
    the outcomes.
    """
    entries = _pair_entries(records)
    published = entries.filter(F.col("kind") == "publish").select("reservationId", "subscriberCode").distinct()
    att = entries.filter(F.col("kind") == "attempt")
    order = _ordered(F.col("time"), nulls_last=False)
    per_pair = att.groupBy("reservationId", "subscriberCode").agg(
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("last_status"),
    ).join(published, ["reservationId", "subscriberCode"], "left_semi")
    first_failed = ~F.col("first_status").between(200, 299)
    agg = per_pair.groupBy("subscriberCode").agg(
        F.count(F.lit(1)).alias("n_attempted_pairs"),
        F.count_if(first_failed).alias("n_first_failed"),
        F.count_if(first_failed & F.col("last_status").between(200, 299)).alias("n_recovered"),
    )
    rate = F.when(F.col("n_first_failed") > 0, F.col("n_recovered") / F.col("n_first_failed"))
    return agg.withColumn("recovery_rate", rate.cast("double"))
