"""Evaluation of recorded agent answers against expected responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.operators.reservations import latency_percentiles


def evaluate_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request and profile: the latest answer, whether it failed and whether it matches.

    The latest response is the greatest (responded_at, response_id). Requests
    with no response get one row with a null profile.
    """
    ids = requests.select("request_id", "expected_response")
    latest = (
        responses.join(ids.select("request_id"), "request_id", "left_semi")
        .groupBy("request_id", "profile")
        .agg(F.max(F.struct("responded_at", "response_id", "response", "error", "latency_ms")).alias("r"))
    )
    scored = latest.join(ids, "request_id", "inner").select(
        "request_id",
        "profile",
        F.col("r.response").isNotNull().alias("answered"),
        F.col("r.error").isNotNull().alias("failed"),
        F.when(F.col("expected_response").isNull() | F.col("r.response").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("expected_response") == F.col("r.response"))
        .alias("exact_match"),
        F.col("r.latency_ms").alias("latency_ms"),
    )
    unanswered = ids.join(responses.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        F.lit(None).cast("string").alias("profile"),
        F.lit(False).alias("answered"),
        F.lit(False).alias("failed"),
        F.lit(None).cast("boolean").alias("exact_match"),
        F.lit(None).cast("double").alias("latency_ms"),
    )
    return scored.unionByName(unanswered)


def evaluation_summary(evaluated: DataFrame) -> DataFrame:
    """Per profile: requests, answered, failed, with an expectation, exact, exact-match rate."""
    agg = evaluated.groupBy("profile").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("answered").alias("n_answered"),
        F.count_if("failed").alias("n_failed"),
        F.count_if(F.col("exact_match").isNotNull()).alias("n_with_expected"),
        F.count_if(F.col("exact_match")).alias("n_exact"),
    )
    rate = F.when(F.col("n_with_expected") > 0, F.col("n_exact") / F.col("n_with_expected"))
    return agg.withColumn("exact_match_rate", rate.cast("double"))


def response_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Per profile: exact count and approximate p50, p95, p99 of response latency."""
    return latency_percentiles(responses, "profile", "latency_ms", "n")


def _words(text: Column) -> Column:
    # Distinct lower-case word tokens (letters, digits, #, _ and -).
    return F.array_distinct(
        F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}#_-]+"), lambda w: w != "")
    )


def _overlap(a: Column, b: Column) -> Column:
    # Share of the words of ``a`` that also occur in ``b``; null when ``a`` has none.
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def judge_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Score every recorded answer for correctness, relevance and groundedness.

    The built-in judge is lexical and runs entirely in Spark expressions:
    correctness compares the answer with the expected response (trimmed,
    case-folded; null without an expectation), relevance is the share of the
    question's words that the answer uses, groundedness the share of the
    answer's words found anywhere in the conversation it answers. A hosted
    judging model can replace it through :func:`logtrail.operators.inference.judge_with_model`.
    """
    req = requests.select(
        "request_id",
        "expected_response",
        F.element_at(F.filter("request.messages", lambda m: m["role"] == "user"), -1)["content"].alias("question"),
        F.array_join(F.transform("request.messages", lambda m: F.coalesce(m["content"], F.lit(""))), " ").alias("context"),
    )
    j = responses.join(req, "request_id", "left")
    answer_words = _words(F.col("response"))
    correct = F.when(
        F.col("expected_response").isNotNull() & F.col("response").isNotNull(),
        F.lower(F.trim(F.col("expected_response"))) == F.lower(F.trim(F.col("response"))),
    )
    return j.select(
        "response_id", "request_id", "profile",
        correct.alias("correct"),
        _overlap(_words(F.col("question")), answer_words).cast("double").alias("relevance"),
        _overlap(answer_words, _words(F.col("context"))).cast("double").alias("groundedness"),
        F.col("response").isNull().alias("unanswered"),
    )
