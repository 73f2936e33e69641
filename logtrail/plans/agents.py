"""Agent jobs: evaluation of recorded answers, batch replies, tool runs and agent loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtrail.operators import evaluation as ev
from logtrail.operators import inference as inf
from logtrail.plans.conversations import profile
from logtrail.plans.reservations import _explained
from logtrail.session import checkpoint_root
from logtrail.sources.tables import read_table

TRACE_TOOLS = ("ops__logs__trace", "ops__logs__trace_v2")


def evaluate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest answer per request and profile: answered, failed, exact match."""
    return ev.evaluate_responses(read_table(spark, data_dir, "eval_requests"),
                                 read_table(spark, data_dir, "agent_responses"))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered, failed and exact-match rate per profile."""
    return ev.evaluation_summary(evaluate_responses(spark, data_dir))


def response_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail response latency per profile."""
    return ev.response_latency_percentiles(read_table(spark, data_dir, "agent_responses"))


def judge_responses(spark: SparkSession, data_dir: str, judge=None) -> DataFrame:
    """Correctness, relevance and groundedness of every recorded answer.

    A judging model is any object with ``score(question, answer, expected)``; without
    one, answers are judged by the words they share with question and expectation.
    """
    requests, responses = read_table(spark, data_dir, "eval_requests"), read_table(spark, data_dir, "agent_responses")
    return inf.judge_with_model(requests, responses, judge) if judge else ev.judge_responses(requests, responses)


def trace_tools(spark: SparkSession, data_dir: str) -> dict[str, inf.ToolFn]:
    """The reservation trace lookup, offered under both trace tool names."""
    checkpoint_root(spark)
    tool = inf.reservation_trace_tool(_explained(spark, data_dir).select("reservationId", "verdict").checkpoint())
    return {name: tool for name in TRACE_TOOLS}


def all_tools(spark: SparkSession, data_dir: str) -> dict[str, inf.ToolFn]:
    """The trace lookup and the functions that the ops profile admits; one named like a trace tool replaces it."""
    return trace_tools(spark, data_dir) | inf.catalog_tools(spark, profile(spark, data_dir))


def generate_replies(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """One assistant reply per stored conversation from the ops profile's model."""
    ops = profile(spark, data_dir)
    return inf.generate_replies(read_table(spark, data_dir, "chat_messages"), ops, model or inf.RuleModel(),
                                model_name="rule-model" if model is None else None)


def execute_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool messages for every pending call of the stored conversations (ops profile)."""
    return inf.execute_tool_calls(read_table(spark, data_dir, "chat_messages"), profile(spark, data_dir),
                                  all_tools(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str, model=None, max_rounds: int = 4) -> DataFrame:
    """Answer every evaluation request with the ops agent and its tools."""
    return inf.answer_requests(read_table(spark, data_dir, "eval_requests"), profile(spark, data_dir),
                               model or inf.RuleModel(), all_tools(spark, data_dir), max_rounds)


# Reference SQL (DuckDB) for the evaluation jobs.

EVALUATE_RESPONSES_SQL = """
WITH r AS (SELECT * FROM agent_responses WHERE request_id IN (SELECT request_id FROM eval_requests)),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY request_id, profile
           ORDER BY responded_at DESC, response_id DESC) = 1)
SELECT l.request_id, l.profile, l.response IS NOT NULL AS answered, l.error IS NOT NULL AS failed,
       CASE WHEN q.expected_response IS NULL OR l.response IS NULL THEN NULL
            ELSE q.expected_response = l.response END AS exact_match, l.latency_ms
FROM latest l JOIN eval_requests q USING (request_id)
UNION ALL
SELECT request_id, NULL, false, false, NULL, NULL FROM eval_requests
WHERE request_id NOT IN (SELECT request_id FROM agent_responses WHERE request_id IS NOT NULL)
"""

EVALUATION_SUMMARY_SQL = f"""
SELECT profile, count(*)::BIGINT AS n_requests, count(*) FILTER (WHERE answered)::BIGINT AS n_answered,
  count(*) FILTER (WHERE failed)::BIGINT AS n_failed,
  count(*) FILTER (WHERE exact_match IS NOT NULL)::BIGINT AS n_with_expected,
  count(*) FILTER (WHERE exact_match)::BIGINT AS n_exact,
  CASE WHEN count(*) FILTER (WHERE exact_match IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE exact_match))::DOUBLE / count(*) FILTER (WHERE exact_match IS NOT NULL) END
       AS exact_match_rate
FROM ({EVALUATE_RESPONSES_SQL}) GROUP BY profile
"""
