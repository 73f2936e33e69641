import json

import pytest

from logtrail.operators import conversations as cv
from logtrail.plans import conversations as plans
from tests.conftest import assert_matches_sql, normalized_rows

CASES = [
    ("match_tool_calls", plans.MATCH_TOOL_CALLS_SQL),
    ("render_tool_calls", plans.RENDER_TOOL_CALLS_SQL),
    ("render_tool_results", plans.RENDER_TOOL_RESULTS_SQL),
    ("render_messages", plans.RENDER_MESSAGES_SQL),
    ("conversation_transcripts", plans.CONVERSATION_TRANSCRIPTS_SQL),
    ("tool_usage_summary", plans.TOOL_USAGE_SUMMARY_SQL),
    ("pending_tool_calls", plans.PENDING_TOOL_CALLS_SQL),
    ("orphan_tool_results", plans.ORPHAN_TOOL_RESULTS_SQL),
    ("conversation_stats", plans.CONVERSATION_STATS_SQL),
    ("route_conversations", plans.ROUTE_CONVERSATIONS_SQL),
    ("prepend_system_prompt", plans.PREPEND_SYSTEM_PROMPT_SQL),
    ("build_eval_requests", plans.BUILD_EVAL_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, sf01), sf01, sql)


def _matches(spark, name, patterns):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(name,)], "name string")
    lit = cv._patterns_literal(patterns)
    return df.select(cv.tool_matches(F.col("name"), lit).alias("m")).first().m


def test_tool_pattern_rules(spark):
    assert _matches(spark, "ops__logs__trace", ("ops.logs.*",))
    assert _matches(spark, "ops__crm__account", ("ops.crm.account",))
    assert not _matches(spark, "ops__crm__accounts", ("ops.crm.account",))
    assert not _matches(spark, "a__b__f", ("a.*.f",))
    assert _matches(spark, "anything", ("*",))
    assert not _matches(spark, None, ("*",))
    assert not _matches(spark, "x", ())
    assert not _matches(spark, "x", None)
    # '_' is not a wildcard.
    assert not _matches(spark, "opsXlogs", ("ops_logs",))


def test_render_assistant_with_two_calls_drops_text(spark):
    # Made-up assistant turn with two tool calls.
    rows = [(1, 0, "assistant", "ignored text",
             [("c1", "ops__logs__trace", None), ("c2", "calculator", '{"x": 1}')], None, None)]
    schema = ("conv_id long, pos long, role string, content string, "
              "tool_calls array<struct<id string, name string, args string>>, tool_call_id string, name string")
    msgs = spark.createDataFrame(rows, schema)
    ops = cv.Profile("ops", ("ops.logs.*",), None)
    got = cv.render_messages(msgs, [ops]).first().rendered
    assert got == ('<tool_call>{\n  "id": "c1",\n  "name": "ops__logs__trace",\n  "arguments": "{}"\n}</tool_call>'
                   '{"id":"c2","name":"calculator","args":"{\\"x\\": 1}"}')


def _brute_chunks(events, patterns):
    def match(name):
        if name is None or not patterns:
            return False
        for p in patterns:
            c = p.replace(".", "__")
            if name == c or ("*" in c and name.startswith(c[:-1])):
                return True
        return False

    def q(x):
        return "null" if x is None else json.dumps(x, ensure_ascii=False)

    def text(v):
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    def render(m):
        role = {"human": "user", "ai": "assistant", "tool": "tool"}.get(m.get("type"), m.get("type"))
        content = m.get("content")
        content = None if content is None else text(content)
        calls = m.get("tool_calls") or []
        if role == "tool":
            if match(m.get("name")):
                r = f'<tool_call_result>{{\n  "id": {q(m.get("tool_call_id"))},\n  "content": {q(content)}\n}}</tool_call_result>'
            else:
                r = f'{{"tool_call_id":{q(m.get("tool_call_id"))},"name":{q(m.get("name"))},"content":{q(content)}}}'
        elif role == "assistant" and calls:
            parts = []
            for c in calls:
                args = c.get("args")
                args = None if args is None else text(args)
                if match(c.get("name")):
                    parts.append(f'<tool_call>{{\n  "id": {q(c.get("id"))},\n  "name": {q(c.get("name"))},\n'
                                 f'  "arguments": {q(args if args is not None else "{}")}\n}}</tool_call>')
                else:
                    parts.append(f'{{"id":{q(c.get("id"))},"name":{q(c.get("name"))},"args":{q(args)}}}')
            r = "".join(parts)
        elif role in ("user", "assistant"):
            r = content
        else:
            r = f'{{"role":{q(role)},"content":{q(content)}}}'
        return (r or "") + "\n\n"

    out = {}
    for conv, pos, event in sorted(events):
        chunks = out.setdefault(conv, [])
        ev = json.loads(event)
        if "messages" in ev:
            chunks.extend(render(m) for m in ev["messages"])
            continue
        for node in ev.values():
            for value in node.values():
                if isinstance(value, list):
                    chunks.extend(render(m) for m in value)
                else:
                    chunks.append(text(value))
    return [(c, i, ch) for c, chunks in out.items() for i, ch in enumerate(chunks)]


def test_flatten_agent_events_equals_brute_force(spark, sf01):
    events = spark.read.parquet(f"{sf01}/agent_events.parquet")
    ops = plans.profile(spark, sf01)
    want = _brute_chunks([(r.conv_id, r.event_pos, r.event) for r in events.collect()], ops.tool_patterns)
    got = plans.flatten_agent_events(spark, sf01).collect()
    assert normalized_rows(got) == normalized_rows(want)
    responses = {r.conv_id: (r.content, r.n_chunks) for r in plans.assemble_responses(spark, sf01).collect()}
    joined = {}
    for conv, _, chunk in sorted(want):
        text, n = joined.get(conv, ("", 0))
        joined[conv] = (text + chunk, n + 1)
    assert responses == joined


def test_append_messages_numbers_after_last(spark):
    schema = "conv_id long, pos long, role string, content string, tool_call_id string, name string"
    state = spark.createDataFrame([(1, 0, "user", "a", None, None), (1, 5, "assistant", "b", None, None)], schema)
    updates = spark.createDataFrame([(1, 9, "tool", "r2", "c2", "t"), (1, 3, "tool", "r1", "c1", "t"),
                                     (2, 4, "tool", "r3", "c3", "t")], schema)
    got = {(r.conv_id, r.pos): (r.content, r.source) for r in cv.append_messages(state, updates).collect()}
    assert got == {(1, 0): ("a", "state"), (1, 5): ("b", "state"), (1, 6): ("r1", "update"),
                   (1, 7): ("r2", "update"), (2, 0): ("r3", "update")}


MSG_SCHEMA = ("conv_id long, pos long, role string, content string, "
              "tool_calls array<struct<id string, name string, args string>>, tool_call_id string, name string")


def test_routes_prompts_and_requests_on_small_conversations(spark):
    # Made-up conversations: 1 alternates five turns; 2 ends with an empty call
    # list; 3 ends waiting on a tool call; 4 has a tool result for an unknown call.
    rows = [
        (1, 0, "user", "u1", None, None, None), (1, 1, "assistant", "a1", None, None, None),
        (1, 2, "user", "u2", None, None, None), (1, 3, "assistant", "a2", [], None, None),
        (1, 4, "user", "u3", None, None, None),
        (2, 0, "user", "hi", None, None, None), (2, 5, "assistant", "done", [], None, None),
        (3, 0, "user", "#R1?", None, None, None),
        (3, 1, "assistant", "", [("c1", "ops__logs__trace", '{"reservation_id": "R1"}')], None, None),
        (3, 1, "assistant", "", [("c1", "ops__logs__trace", '{"reservation_id": "R1"}')], None, None),
        (4, 0, "tool", "ok", None, "nope", "calculator"), (4, 1, "tool", "ok", None, None, "calculator"),
    ]
    msgs = spark.createDataFrame(rows, MSG_SCHEMA)
    routes = {r.conv_id: (r.last_pos, r.route) for r in cv.route_conversations(msgs).collect()}
    assert routes == {1: (4, "end"), 2: (5, "end"), 3: (1, "continue"), 4: (1, "end")}

    empty_prompt = cv.Profile("strict", ("a.*.f",), "")
    with_prompt = cv.Profile("ops", ("ops.logs.*",), "Be brief.")
    prepended = cv.prepend_system_prompt(msgs, [empty_prompt, with_prompt])
    heads = prepended.filter("pos = -1").collect()
    assert {(r.profile, r.conv_id) for r in heads} == {("ops", c) for c in (1, 2, 3, 4)}
    assert all(r.role == "system" and r.content == "Be brief." for r in heads)
    assert prepended.filter("profile = 'strict'").count() == 11

    requests = {(r.conv_id, r.pos): (r.n_messages, r.expected_response)
                for r in cv.build_eval_requests(msgs).collect()}
    assert requests[(1, 0)] == (1, "a1") and requests[(1, 2)] == (3, "a2") and requests[(1, 4)] == (5, None)
    assert requests[(3, 0)] == (1, None)

    pending = [(r.conv_id, r.call_id, r.is_last) for r in cv.pending_tool_calls(msgs).collect()]
    assert pending == [(3, "c1", True)]
    orphans = {(r.conv_id, r.pos) for r in cv.orphan_tool_results(msgs).collect()}
    assert orphans == {(4, 0), (4, 1)}
    stats = {r.conv_id: (r.n_messages, r.n_tool_calls, r.has_gaps) for r in cv.conversation_stats(msgs).collect()}
    assert stats[2] == (2, 0, True) and stats[3] == (2, 1, False)


def test_no_profiles_gives_no_rows(spark):
    msgs = spark.createDataFrame([(1, 0, "user", "hi", None, None, None)], MSG_SCHEMA)
    assert cv.render_messages(msgs, []).count() == 0
    assert cv.prepend_system_prompt(msgs, []).count() == 0
    assert cv.load_profiles(spark.createDataFrame([], "profile string, tool_patterns array<string>, prompt string")) == []


def test_chunk_numbering_across_slices_equals_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(7, e, n, 0, k, f"c{e}-{n}-{k}") for e in range(200) for n in range(e % 2 + 1) for k in range(2)]
    rows += [(8, 5, 0, 0, 0, "x")]
    pieces = spark.createDataFrame(rows, "conv_id long, event_pos long, node_pos int, key_pos int, elem_pos int, "
                                         "chunk string")
    got = cv.number_chunks(pieces)
    w = Window.partitionBy("conv_id").orderBy("event_pos", "node_pos", "key_pos", "elem_pos")
    want = pieces.select("conv_id", (F.row_number().over(w) - 1).cast("int").alias("chunk_pos"), "chunk")
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
