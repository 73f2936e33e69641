"""Questions about reservations and properties, put before the agent or answered, against plain Python."""

import json
import os
import re
from collections import defaultdict

import pytest
from logtrail.plans import reservations

FOLDERS = ["sf0.01", "odd"]


def _messages(spark, folder):
    return {(m.conv_id, m.pos): m for m in spark.read.parquet(f"{folder}/chat_messages.parquet").collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_record_reaches_the_model(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    messages, records, steps = _messages(spark, folder), defaultdict(list), {}
    for r in reservations.reservation_timeline(spark, folder).collect():
        steps[(r.payload_id, r.seq)] = r.step
    for r in reservations._records(spark, folder).collect():
        fields = {k: v for k, v in r.asDict().items() if v is not None and k not in ("payload_id", "seq")}
        if r.time:
            fields["time"] = r.time.isoformat(timespec="microseconds") + "Z"
        records[r.reservationId].append((steps[(r.payload_id, r.seq)], fields))
    got = {(r.conv_id, r.pos): r for r in reservations.ground_reservation_questions(spark, folder).collect()}
    questions = {k: sorted(set(re.findall(r"#([A-Za-z0-9_-]+)", m.content or ""))) for k, m in messages.items() if m.role == "user"}
    assert set(got) == {k for k, ids in questions.items() if ids}
    assert any(len(r.reservation_ids) > 1 for r in got.values()) or folder.endswith("odd")
    for (conv_id, pos), r in got.items():
        ids = questions[(conv_id, pos)]
        logs = [fields for i in ids for _, fields in sorted(records.get(i, []), key=lambda x: x[0])]
        assert r.reservation_ids == ids and r.unknown_ids == [i for i in ids if i not in records] and r.n_records == len(logs)
        said = [(m.role, m.content) for _, m in sorted((k, m) for k, m in messages.items() if k[0] == conv_id and k[1] <= pos)]
        at = next(i for i, (role, _) in enumerate(said) if role == "user")
        added = r.messages[at]
        assert added.role == "user" and json.loads(added.content) == logs
        assert [tuple(m) for m in r.messages[:at] + r.messages[at + 1 :]] == said and r.n_messages == len(said) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_expectations_come_from_the_traces(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    explained = {r.reservationId: f"#{r.reservationId}: {r.verdict}\n{r.steps}" for r in reservations.explain_reservations(spark, folder).collect()}
    got = {r.request_id: r for r in reservations.complete_eval_expectations(spark, folder).collect()}
    stored = spark.read.parquet(f"{folder}/eval_requests.parquet").collect()
    assert len(got) == len(stored)
    for q in stored:
        r, asked = got[q.request_id], [m.content for m in (q.request.messages or []) if m.role == "user"]
        ids = sorted(set(re.findall(r"#([A-Za-z0-9_-]+)", (asked or [None])[-1] or "")))
        assert r.reservation_ids == ids and r.request == q.request and r.created_at == q.created_at
        if q.expected_response is not None:
            assert (r.origin, r.expected_response) == ("given", q.expected_response)
        elif ids:
            assert (r.origin, r.expected_response) == ("traces", "\n".join(explained.get(i, f"#{i}: unknown") for i in ids))
        else:
            assert (r.origin, r.expected_response) == ("none", None)


def _key(event):
    return tuple((v is not None, v) for v in event)
