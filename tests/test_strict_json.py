"""JSON is read by its kinds: made-up payloads and events whose strings hold JSON themselves."""

import json

from logtrail.operators.conversations import Profile, flatten_agent_events
from logtrail.operators.reservations import explode_payloads, payload_status


def test_string_elements_are_not_records(spark):
    payload = json.dumps([{"reservationId": "R1", "msg": "[1]"}, json.dumps({"reservationId": "R2"}), 5, None])
    rows = explode_payloads(spark.createDataFrame([(1, payload)], "payload_id long, payload string")).collect()
    assert [(r.seq, r.reservationId, r.msg, r.parse_error) for r in sorted(rows, key=lambda r: r.seq)] == [
        (0, "R1", "[1]", False), (1, None, None, False), (2, None, None, False), (3, None, None, False)
    ]


def test_repeated_keys_do_not_hide_records(spark):
    payload = '[{"reservationId": "R1", "system": "a", "system": "b"}]'
    rows = explode_payloads(spark.createDataFrame([(1, payload)], "payload_id long, payload string")).collect()
    assert [(r.reservationId, r.parse_error) for r in rows] == [("R1", False)]


def test_text_after_the_array_makes_a_payload_unreadable(spark):
    payloads = ['[{"reservationId": "R1"}] junk]', "[1] [2]", "[]", '{"a": [1]}', None]
    table = spark.createDataFrame([(i, p, None) for i, p in enumerate(payloads)], "payload_id long, payload string, received_at timestamp")
    errors = {r.payload_id: (r.seq, r.parse_error) for r in explode_payloads(table).collect()}
    assert errors == {0: (None, True), 1: (None, True), 2: (None, False), 3: (None, True), 4: (None, True)}
    assert {r.payload_id: r.status for r in payload_status(table).collect()} == {
        0: "invalid", 1: "invalid", 2: "ok", 3: "invalid", 4: "null"
    }


def test_strings_that_hold_lists_stay_text(spark):
    event = {"node": {"z": "[1, 2]", "a": {"k": 1}, "m": [{"type": "human", "content": "hi"}], "n": None, "e": []}}
    events = spark.createDataFrame([(1, 0, json.dumps(event))], "conv_id long, event_pos long, event string")
    chunks = [r.chunk for r in sorted(flatten_agent_events(events, Profile("ops", (), "")).collect(), key=lambda r: r.chunk_pos)]
    assert chunks[:2] == ["[1, 2]", '{"k":1}'] and "hi" in chunks[2] and chunks[3:] == ["null"]
