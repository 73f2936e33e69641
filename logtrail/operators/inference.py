"""Batch agent inference: model replies, tool runs and bounded agent loops over tables.

A chat model is any Python object with ``reply(history) -> dict`` where
``history`` is a list of ``{"role", "content", "tool_calls"}`` dicts in order
and the result has ``content`` and optionally ``tool_calls`` (list of
``{"id", "name", "args"}``). It runs inside ``mapInPandas`` on the executors,
one Arrow batch of conversations at a time; an exception becomes that row's
``error`` instead of failing the job.

Tools are DataFrame functions, not per-row Python: a tool takes the pending
calls ``(conv_id, call_id, args)`` and returns ``(conv_id, call_id, content)``
by joining against tables, so a tool over the reservation traces is a Spark
join, distributed like any other.

Model calls are not idempotent, and Spark may recompute a partition. The agent
loop therefore checkpoints every round to the session's checkpoint folder
before using it again.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtrail.operators.conversations import Profile, distinct_messages, tool_matches, _patterns_literal
from logtrail.session import checkpoint_root

REPLY_SCHEMA = (
    "conv_id long, last_pos long, content string, tool_calls array<struct<id string, name string, args string>>, error string"
)

ToolFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RuleModel:
    """A deterministic offline stand-in for a hosted chat model.

    It looks only at the last message: a user message naming ``#<id>`` gets a
    call to the trace tool, a tool result is repeated as the answer, anything
    else gets ``no lookup needed``. Useful to exercise the data flow end to
    end without network access.
    """

    trace_tool: str = "ops__logs__trace"

    def reply(self, history: list[dict]) -> dict:
        if not history:
            return {"content": "no lookup needed", "tool_calls": []}
        last = history[-1]
        if last.get("role") == "user":
            m = re.search(r"#([A-Za-z0-9_-]+)", last.get("content") or "")
            if m:
                call_id = f"call-{zlib.crc32(f'{len(history)}:{m.group(1)}'.encode()):010d}"
                return {"content": "", "tool_calls": [
                    {"id": call_id, "name": self.trace_tool, "args": json.dumps({"reservation_id": m.group(1)})}
                ]}
        if last.get("role") == "tool":
            return {"content": last.get("content"), "tool_calls": []}
        return {"content": "no lookup needed", "tool_calls": []}


def _reply_batches(model) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for conv_id, last_pos, history in zip(pdf["conv_id"], pdf["last_pos"], pdf["history"]):
                place = {"conv_id": conv_id, "last_pos": last_pos}
                items = [
                    {"role": h["role"], "content": h["content"],
                     "tool_calls": list(h["tool_calls"]) if h["tool_calls"] is not None else []}
                    for h in history
                ]
                try:
                    r = model.reply(items)
                    calls = [
                        {"id": c.get("id"), "name": c.get("name"), "args": c.get("args")}
                        for c in (r.get("tool_calls") or [])
                    ]
                    out.append({**place, "content": r.get("content"), "tool_calls": calls, "error": None})
                except Exception as exc:  # recorded per row
                    out.append({**place, "content": None, "tool_calls": None, "error": f"{type(exc).__name__}: {exc}"})
            yield pd.DataFrame(out, columns=["conv_id", "last_pos", "content", "tool_calls", "error"])

    return run


def histories(messages: DataFrame, profile: Profile) -> DataFrame:
    """Each conversation's model input under a profile: system prompt first, then messages by pos."""
    m = distinct_messages(messages).select("conv_id", "pos", "role", "content", "tool_calls")
    if profile.prompt:
        heads = m.select("conv_id").distinct().select(
            "conv_id", F.lit(-1).cast("long").alias("pos"), F.lit("system").alias("role"),
            F.lit(profile.prompt).alias("content"),
            F.lit(None).cast("array<struct<id:string,name:string,args:string>>").alias("tool_calls"),
        )
        m = m.unionByName(heads)
    return m.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "role", "content", "tool_calls"))).alias("history"),
        F.max("pos").alias("last_pos"),
    )


def generate_replies(messages: DataFrame, profile: Profile, model, model_name: str | None = None) -> DataFrame:
    """One new assistant message per conversation, with the model error (if any) per row.

    The replies are checkpointed, so using the result again doesn't call the model again.
    """
    checkpoint_root(messages.sparkSession)
    h = histories(messages, profile).select("conv_id", "last_pos", "history")
    replies = h.mapInPandas(_reply_batches(model), REPLY_SCHEMA).checkpoint()
    return replies.select(
        "conv_id",
        (F.col("last_pos") + 1).alias("pos"),
        F.lit("assistant").alias("role"),
        "content",
        "tool_calls",
        F.lit(None).cast("string").alias("tool_call_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(profile.name).alias("profile"),
        F.lit(model_name).cast("string").alias("model"),
        "error",
    )


def pending_calls(messages: DataFrame) -> DataFrame:
    """Assistant calls anywhere in a conversation that have no tool result yet.

    ``last_pos`` is the conversation's last position, after which results go.
    """
    m = distinct_messages(messages)
    last = m.groupBy("conv_id").agg(F.max("pos").alias("last_pos"))
    calls = m.filter(F.col("role") == "assistant").select(
        "conv_id", "pos", F.posexplode("tool_calls").alias("call_index", "call")
    ).join(last, "conv_id").select("conv_id", "last_pos", "pos", "call_index", F.col("call.id").alias("call_id"),
                                   F.col("call.name").alias("name"), F.col("call.args").alias("args"))
    answered = m.filter(F.col("role") == "tool").select("conv_id", F.col("tool_call_id").alias("call_id")).distinct()
    return calls.join(answered, ["conv_id", "call_id"], "left_anti")


def reservation_trace_tool(explained: DataFrame) -> ToolFn:
    """Tool: look up a reservation's delivery verdict by ``reservation_id`` in the call arguments."""
    verdicts = explained.select(F.col("reservationId").alias("rid"), "verdict")

    def run(calls: DataFrame) -> DataFrame:
        c = calls.withColumn("rid", F.get_json_object("args", "$.reservation_id"))
        j = c.join(verdicts, "rid", "left")
        content = F.when(
            F.col("verdict").isNotNull(),
            F.to_json(F.struct(F.col("rid").alias("reservationId"), F.col("verdict"))),
        ).otherwise(F.to_json(F.struct(F.col("rid").alias("reservationId"), F.lit("unknown").alias("verdict"))))
        return j.select("conv_id", "call_id", content.alias("content"))

    return run


def catalog_tools(spark: SparkSession, profile: Profile) -> dict[str, ToolFn]:
    """Tools for the user-defined functions of the current schema and session that the profile admits, by their names.

    Such a function takes the arguments of a call as JSON text and returns the result
    as text. An error inside it fails the job, so it should return errors as text too.
    """

    def tool(function: str) -> ToolFn:
        return lambda calls: calls.select("conv_id", "call_id", F.call_function(function, F.col("args")).cast("string").alias("content"))

    name = F.substring_index("function", ".", -1)
    functions = spark.sql("SHOW USER FUNCTIONS").filter(tool_matches(name, _patterns_literal(profile.tool_patterns)))
    return {r["name"]: tool(r["function"]) for r in functions.select("function", name.alias("name")).collect()}


def execute_tool_calls(messages: DataFrame, profile: Profile, tools: dict[str, ToolFn]) -> DataFrame:
    """Run the profile's admitted tools for every pending call: one tool message per call id.

    Calls the profile does not admit, and admitted names without a tool, get an
    error message as their result so the conversation can continue.
    """
    pend = pending_calls(messages).dropDuplicates(["conv_id", "call_id"])
    admitted = tool_matches(F.col("name"), _patterns_literal(profile.tool_patterns))
    pend = pend.withColumn("admitted", admitted)
    results = []
    for name, fn in tools.items():
        sub = pend.filter(F.col("admitted") & (F.col("name") == name)).select("conv_id", "call_id", "args")
        results.append(fn(sub))
    known = list(tools)
    errors = pend.filter(~F.col("admitted") | ~F.col("name").isin(*known) | F.col("name").isNull()).select(
        "conv_id", "call_id",
        F.when(~F.col("admitted"), F.concat(F.lit("error: tool not enabled: "), F.coalesce("name", F.lit("null"))))
        .otherwise(F.concat(F.lit("error: no such tool: "), F.col("name"))).alias("content"),
    )
    out = errors
    for r in results:
        out = out.unionByName(r)
    ordered = pend.select("conv_id", "call_id", "name", "last_pos", F.col("pos").alias("call_pos"), "call_index")
    j = out.join(ordered, ["conv_id", "call_id"])
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy("call_pos", "call_index", "call_id"))
    return j.select(
        "conv_id", (F.col("last_pos") + rank).alias("pos"), F.lit("tool").alias("role"), "content",
        F.lit(None).cast("array<struct<id:string,name:string,args:string>>").alias("tool_calls"),
        F.col("call_id").alias("tool_call_id"), "name",
    )


MESSAGE_COLUMNS = ["conv_id", "pos", "role", "content", "tool_calls", "tool_call_id", "name"]


def requests_as_messages(requests: DataFrame) -> DataFrame:
    """Evaluation requests as conversation messages (conv_id = request_id)."""
    return requests.select("request_id", F.posexplode("request.messages").alias("pos", "m")).select(
        F.col("request_id").alias("conv_id"), F.col("pos").cast("long").alias("pos"),
        F.col("m.role").alias("role"), F.col("m.content").alias("content"),
        F.lit(None).cast("array<struct<id:string,name:string,args:string>>").alias("tool_calls"),
        F.lit(None).cast("string").alias("tool_call_id"), F.lit(None).cast("string").alias("name"),
    )


def answer_requests(requests: DataFrame, profile: Profile, model, tools: dict[str, ToolFn],
                    max_rounds: int = 4) -> DataFrame:
    """Answer every request with a tool-calling agent, for at most ``max_rounds`` model turns.

    Each round the model replies to the unfinished conversations; replies
    with tool calls get their tool results appended and stay unfinished.
    Every round's state is checkpointed so the model is never called twice
    for the same turn.
    """
    checkpoint_root(requests.sparkSession)
    state = requests_as_messages(requests).checkpoint()
    active = state.select("conv_id").distinct()
    errors = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        unfinished = state.join(active, "conv_id", "left_semi")
        replies = generate_replies(unfinished, profile, model)
        err = replies.filter(F.col("error").isNotNull()).select("conv_id", "error")
        errors = err if errors is None else errors.unionByName(err)
        state = state.unionByName(replies.select(*MESSAGE_COLUMNS))
        calling = replies.filter(F.coalesce(F.size("tool_calls") > 0, F.lit(False)) & F.col("error").isNull())
        active = calling.select("conv_id")
        if active.limit(1).count() == 0:
            state = state.checkpoint()
            break
        results = execute_tool_calls(state.join(active, "conv_id", "left_semi"), profile, tools)
        state = state.unionByName(results.select(*MESSAGE_COLUMNS)).checkpoint()
    last = distinct_messages(state).groupBy("conv_id").agg(F.max(F.struct("pos", "role", "content", "tool_calls")).alias("l"))
    err = errors.groupBy("conv_id").agg(F.max("error").alias("error")) if errors is not None else None
    out = last.select(
        F.col("conv_id").alias("request_id"),
        F.lit(profile.name).alias("profile"),
        F.when(F.col("l.role") == "assistant", F.col("l.content")).alias("response"),
        ((F.col("l.role") == "assistant") & ~F.coalesce(F.size("l.tool_calls") > 0, F.lit(False))).alias("finished"),
        F.lit(rounds).alias("rounds_run"),
    )
    if err is not None:
        out = out.join(err.withColumnRenamed("conv_id", "request_id"), "request_id", "left")
        out = out.withColumn("finished", F.col("finished") & F.col("error").isNull())  # a failed call is no answer
    else:
        out = out.withColumn("error", F.lit(None).cast("string"))
    return out


JUDGE_SCHEMA = "response_id long, correctness double, relevance double, groundedness double, error string"


def judge_with_model(requests: DataFrame, responses: DataFrame, judge) -> DataFrame:
    """Score answers with a judging model: ``judge.score(question, answer, expected) -> dict``.

    Runs in ``mapInPandas`` batches on the executors; failures are recorded per row.
    """
    q = requests.select(
        "request_id", "expected_response",
        F.element_at(F.filter("request.messages", lambda m: m["role"] == "user"), -1)["content"].alias("question"),
    )
    rows = responses.join(q, "request_id", "left").select("response_id", "question", "response", "expected_response")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, question, answer, expected in pdf.itertuples(index=False):
                try:
                    s = judge.score(question, answer, expected)
                    out.append((rid, s.get("correctness"), s.get("relevance"), s.get("groundedness"), None))
                except Exception as exc:  # recorded per row
                    out.append((rid, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["response_id", "correctness", "relevance", "groundedness", "error"])

    return rows.mapInPandas(run, JUDGE_SCHEMA)
