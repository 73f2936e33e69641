import pytest
from pyspark.sql import functions as F

from logtrail.operators import inference as inf
from logtrail.plans import agents as plans
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("name,sql", [("evaluate_responses", plans.EVALUATE_RESPONSES_SQL),
                                      ("evaluation_summary", plans.EVALUATION_SUMMARY_SQL)])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, sf01), sf01, sql)


def _nearest_rank(values, p):
    import math

    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


def test_response_latency_percentiles_within_tolerance(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/agent_responses.parquet").filter("latency_ms IS NOT NULL").collect()
    by = {}
    for r in rows:
        by.setdefault(r.profile, []).append(r.latency_ms)
    got = {r.profile: r for r in plans.response_latency_percentiles(spark, sf01).collect()}
    assert set(got) == set(by)
    for prof, vals in by.items():
        g = got[prof]
        assert g.n == len(vals)
        for p, value in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            if len(vals) < 100:
                assert value == _nearest_rank(vals, p)
            else:
                frac = sum(1 for v in vals if v <= value) / len(vals)
                assert value in vals and abs(frac - p) <= 0.01


def test_judge_scores_are_bounded(spark, sf01):
    rows = plans.judge_responses(spark, sf01).collect()
    assert rows
    for r in rows:
        for s in (r.relevance, r.groundedness):
            assert s is None or 0.0 <= s <= 1.0


def test_generate_replies_one_per_conversation(spark, sf01):
    replies = plans.generate_replies(spark, sf01)
    n_conv = spark.read.parquet(f"{sf01}/chat_messages.parquet").select("conv_id").distinct().count()
    assert replies.count() == n_conv
    assert replies.select("conv_id").distinct().count() == n_conv


class _Failing:
    def reply(self, history):
        raise RuntimeError("model down")


def test_model_errors_are_recorded_per_row(spark):
    # Made-up two-message conversation.
    msgs = spark.createDataFrame(
        [(1, 0, "user", "hi", None, None, None)],
        "conv_id long, pos long, role string, content string, "
        "tool_calls array<struct<id string, name string, args string>>, tool_call_id string, name string",
    )
    ops = inf.Profile("ops", ("ops.logs.*",), "Be brief.")
    r = inf.generate_replies(msgs, ops, _Failing()).first()
    assert r.content is None and "model down" in r.error


def test_execute_tool_calls_answers_each_pending_call(spark, sf01):
    from logtrail.plans.conversations import pending_tool_calls

    pending = pending_tool_calls(spark, sf01).select("conv_id", "call_id").distinct()
    results = plans.execute_tool_calls(spark, sf01)
    assert results.select("conv_id", "tool_call_id").distinct().count() == pending.count() == results.count()


def test_sql_functions_run_as_tools(spark):
    # A made-up conversation with one answered call and two pending ones.
    calls = [(name, name, '{"n": 2}') for name in ("ops__logs__echo", "ops__logs__none", "answered")]
    msgs = spark.createDataFrame(
        [(1, 0, "assistant", "", calls, None, None), (1, 1, "tool", "done", None, "answered", "answered")],
        "conv_id long, pos long, role string, content string, "
        "tool_calls array<struct<id string, name string, args string>>, tool_call_id string, name string",
    )
    spark.sql("CREATE TEMPORARY FUNCTION ops__logs__echo(args STRING) RETURNS STRING "
              "RETURN concat('n is ', get_json_object(args, '$.n'))")
    try:
        ops = inf.Profile("ops", ("ops.logs.*",), "Be brief.")
        got = inf.execute_tool_calls(msgs, ops, inf.catalog_tools(spark, ops)).collect()
        assert inf.catalog_tools(spark, inf.Profile("none", (), "")) == {}
    finally:
        spark.sql("DROP TEMPORARY FUNCTION ops__logs__echo")
    assert {(r.tool_call_id, r.pos, r.content) for r in got} == {
        ("ops__logs__echo", 2, "n is 2"), ("ops__logs__none", 3, "error: no such tool: ops__logs__none"),
    }


def test_answer_requests_finishes_with_rule_model(spark, sf01):
    out = plans.answer_requests(spark, sf01)
    n = spark.read.parquet(f"{sf01}/eval_requests.parquet").count()
    assert out.count() == n
    assert out.filter(~F.col("finished")).count() == 0
    # A request naming a reservation was answered from the trace tool's verdict.
    traced = out.filter(F.col("response").contains("verdict")).count()
    assert traced > 0


class _LengthJudge:
    """A made-up judge: scores by answer length, fails on empty answers."""

    def score(self, question, answer, expected):
        if not answer:
            raise ValueError("nothing to judge")
        return {"correctness": float(answer == expected) if expected else None,
                "relevance": min(1.0, len(answer) / 100.0), "groundedness": 0.5}


def test_judge_with_model_records_errors_per_row(spark, sf01):
    requests = spark.read.parquet(f"{sf01}/eval_requests.parquet")
    responses = spark.read.parquet(f"{sf01}/agent_responses.parquet")
    got = inf.judge_with_model(requests, responses, _LengthJudge()).collect()
    assert len(got) == responses.count()
    unanswered = responses.filter("response IS NULL OR response = ''").count()
    assert sum(1 for r in got if r.error) == unanswered
    assert all(r.groundedness == 0.5 for r in got if not r.error)


def test_answer_requests_stops_at_the_round_cap(spark, sf01):
    class _AlwaysCalls:
        def reply(self, history):
            return {"content": "", "tool_calls": [{"id": f"c{len(history)}", "name": "ops__logs__trace",
                                                   "args": '{"reservation_id": "X"}'}]}

    out = plans.answer_requests(spark, sf01, model=_AlwaysCalls(), max_rounds=2)
    rows = out.collect()
    assert rows and all(not r.finished and r.rounds_run == 2 for r in rows)
