"""Conversation tables: tool matching, rendering, routing and request building.

Messages are rows ``(conv_id, pos, role, content, tool_calls, tool_call_id,
name)``; a repeated row counts once. Agent profiles (``agent_settings``) are
configuration: a handful of rows that are size-checked, collected once and
inlined into the plan as a literal array, so every per-profile result is a
per-row expansion (``explode``) of the messages, never a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrail.functions.numbering import number_within
from logtrail.functions.text import json_literal as q
from logtrail.session import checkpoint_root

# Positions per slice when ranking appended messages within a conversation.
APPEND_SLICE_POSITIONS = 1024

NL = "\n"


@dataclass(frozen=True)
class Profile:
    name: str
    tool_patterns: tuple[str, ...] | None
    prompt: str | None


def load_profiles(settings: DataFrame) -> list[Profile]:
    """The agent profiles of a settings table: configuration kept by hand, one row per agent."""
    rows = settings.select("profile", "tool_patterns", "prompt").collect()
    return [
        Profile(r.profile, None if r.tool_patterns is None else tuple(r.tool_patterns), r.prompt) for r in rows
    ]


def _patterns_literal(patterns: tuple[str, ...] | None) -> Column:
    if patterns is None:
        return F.lit(None).cast("array<string>")
    return F.array(*[F.lit(p) for p in patterns]).cast("array<string>")


def profiles_column(profiles: list[Profile]) -> Column:
    """The profiles as a literal ``array<struct<profile, patterns, prompt>>``."""
    return F.array(
        *[
            F.struct(
                F.lit(p.name).alias("profile"),
                _patterns_literal(p.tool_patterns).alias("patterns"),
                F.lit(p.prompt).cast("string").alias("prompt"),
            )
            for p in profiles
        ]
    )


def for_each_profile(df: DataFrame, profiles: list[Profile]) -> DataFrame:
    """Repeat every row once per profile, adding ``profile``, ``patterns`` and ``prompt``."""
    if not profiles:
        return df.select(
            "*", F.lit(None).cast("string").alias("profile"), F.lit(None).cast("array<string>").alias("patterns"),
            F.lit(None).cast("string").alias("prompt"),
        ).limit(0)
    return df.withColumn("_p", F.explode(profiles_column(profiles))).select(
        "*", F.col("_p.profile").alias("profile"), F.col("_p.patterns").alias("patterns"),
        F.col("_p.prompt").alias("prompt"),
    ).drop("_p")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, pos); rows equal on that key are copies of each other."""
    return messages.dropDuplicates(["conv_id", "pos"])


def tool_matches(name: Column, patterns: Column) -> Column:
    """Whether a tool name is admitted as a catalog function by a pattern list.

    In each pattern dots become ``__``; the name matches a converted pattern
    exactly, or, if the pattern holds ``*`` anywhere, starts with the pattern
    minus its last character. A null name or a null/empty list matches nothing.
    """
    def one(p: Column) -> Column:
        c = F.replace(p, F.lit("."), F.lit("__"))
        prefix = F.substring(c, 1, F.greatest(F.length(c) - 1, F.lit(0)))
        return (name == c) | (F.contains(c, F.lit("*")) & F.startswith(name, prefix))

    return F.coalesce(name.isNotNull() & F.exists(patterns, one), F.lit(False))


def render_call(call: Column, patterns: Column) -> Column:
    """One tool call as display text: a tagged, indented block if admitted, else compact JSON."""
    cid, name, args = call["id"], call["name"], call["args"]
    matched = F.concat(
        F.lit("<tool_call>{" + NL + '  "id": '), q(cid),
        F.lit("," + NL + '  "name": '), q(name),
        F.lit("," + NL + '  "arguments": '), q(F.coalesce(args, F.lit("{}"))),
        F.lit(NL + "}</tool_call>"),
    )
    plain = F.concat(F.lit('{"id":'), q(cid), F.lit(',"name":'), q(name), F.lit(',"args":'), q(args), F.lit("}"))
    return F.when(tool_matches(name, patterns), matched).otherwise(plain)


def render_calls(tool_calls: Column, patterns: Column) -> Column:
    """All calls of a message rendered and concatenated in list order."""
    return F.array_join(F.transform(tool_calls, lambda c: render_call(c, patterns)), "")


def render_result(tool_call_id: Column, name: Column, content: Column, patterns: Column) -> Column:
    """A tool result message as display text."""
    matched = F.concat(
        F.lit("<tool_call_result>{" + NL + '  "id": '), q(tool_call_id),
        F.lit("," + NL + '  "content": '), q(content),
        F.lit(NL + "}</tool_call_result>"),
    )
    plain = F.concat(
        F.lit('{"tool_call_id":'), q(tool_call_id), F.lit(',"name":'), q(name),
        F.lit(',"content":'), q(content), F.lit("}"),
    )
    return F.when(tool_matches(name, patterns), matched).otherwise(plain)


def _has_calls(tool_calls: Column) -> Column:
    return F.coalesce(F.size(tool_calls) > 0, F.lit(False))


def render_message(role: Column, content: Column, tool_calls: Column, tool_call_id: Column,
                   name: Column, patterns: Column) -> Column:
    """Any message as display text, by its kind."""
    other = F.concat(F.lit('{"role":'), q(role), F.lit(',"content":'), q(content), F.lit("}"))
    return (
        F.when(role == "tool", render_result(tool_call_id, name, content, patterns))
        .when((role == "assistant") & _has_calls(tool_calls), render_calls(tool_calls, patterns))
        .when(role.isin("user", "assistant"), content)
        .otherwise(other)
    )


def tool_calls_of(messages: DataFrame, role: str | None = "assistant") -> DataFrame:
    """One row per tool call: conv_id, pos, call_index, call_id, name, args."""
    m = distinct_messages(messages)
    if role is not None:
        m = m.filter(F.col("role") == role)
    return m.select("conv_id", "pos", F.posexplode("tool_calls").alias("call_index", "call")).select(
        "conv_id", "pos", F.col("call_index").cast("int").alias("call_index"),
        F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.args").alias("args"),
    )


def match_tool_calls(messages: DataFrame, profiles: list[Profile]) -> DataFrame:
    calls = for_each_profile(tool_calls_of(messages, role=None), profiles)
    return calls.select(
        "profile", "conv_id", "pos", "call_index", "call_id", "name",
        tool_matches(F.col("name"), F.col("patterns")).alias("matched"),
    )


def render_tool_calls(messages: DataFrame, profiles: list[Profile]) -> DataFrame:
    m = distinct_messages(messages).filter((F.col("role") == "assistant") & _has_calls(F.col("tool_calls")))
    m = for_each_profile(m.select("conv_id", "pos", "tool_calls"), profiles)
    return m.select("profile", "conv_id", "pos", render_calls(F.col("tool_calls"), F.col("patterns")).alias("rendered"))


def render_tool_results(messages: DataFrame, profiles: list[Profile]) -> DataFrame:
    m = distinct_messages(messages).filter(F.col("role") == "tool")
    m = for_each_profile(m.select("conv_id", "pos", "tool_call_id", "name", "content"), profiles)
    return m.select(
        "profile", "conv_id", "pos",
        render_result(F.col("tool_call_id"), F.col("name"), F.col("content"), F.col("patterns")).alias("rendered"),
    )


def render_messages(messages: DataFrame, profiles: list[Profile]) -> DataFrame:
    m = for_each_profile(distinct_messages(messages), profiles)
    rendered = render_message(
        F.col("role"), F.col("content"), F.col("tool_calls"), F.col("tool_call_id"), F.col("name"), F.col("patterns")
    )
    return m.select("profile", "conv_id", "pos", "role", rendered.alias("rendered"))


def transcripts(rendered: DataFrame) -> DataFrame:
    """One transcript per conversation: each rendering (null as '') plus a blank line, in pos order."""
    parts = F.array_sort(F.collect_list(F.struct("pos", F.coalesce("rendered", F.lit("")).alias("r"))))
    agg = rendered.groupBy("conv_id").agg(parts.alias("parts"))
    return agg.select(
        "conv_id",
        F.size("parts").cast("int").alias("n_messages"),
        F.array_join(F.transform("parts", lambda x: F.concat(x["r"], F.lit(NL + NL))), "").alias("transcript"),
    )


def _answered(calls: DataFrame, messages: DataFrame) -> DataFrame:
    results = (
        distinct_messages(messages)
        .filter((F.col("role") == "tool") & F.col("tool_call_id").isNotNull())
        .select("conv_id", F.col("tool_call_id").alias("call_id"), F.lit(True).alias("answered"))
        .distinct()
    )
    return calls.join(results, ["conv_id", "call_id"], "left").withColumn(
        "answered", F.coalesce(F.col("answered"), F.lit(False))
    )


def tool_usage_summary(messages: DataFrame, ops: Profile) -> DataFrame:
    calls = _answered(tool_calls_of(messages), messages)
    agg = calls.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("conv_id").alias("n_conversations"),
        F.count_if("answered").alias("n_answered"),
    )
    return agg.select(
        "name", "n_calls", "n_conversations", "n_answered",
        (F.col("n_calls") - F.col("n_answered")).alias("n_pending"),
        tool_matches(F.col("name"), _patterns_literal(ops.tool_patterns)).alias("matched_ops"),
    )


def pending_tool_calls(messages: DataFrame) -> DataFrame:
    calls = _answered(tool_calls_of(messages), messages).filter(~F.col("answered"))
    last = distinct_messages(messages).groupBy("conv_id").agg(F.max("pos").alias("last_pos"))
    return calls.join(last, "conv_id", "left").select(
        "conv_id", "pos", "call_index", "call_id", "name", (F.col("pos") == F.col("last_pos")).alias("is_last")
    )


def orphan_tool_results(messages: DataFrame) -> DataFrame:
    ids = tool_calls_of(messages, role=None).filter(F.col("call_id").isNotNull()).select(
        "conv_id", F.col("call_id").alias("tool_call_id")
    ).distinct()
    tools = distinct_messages(messages).filter(F.col("role") == "tool").select("conv_id", "pos", "tool_call_id", "name")
    return tools.join(ids, ["conv_id", "tool_call_id"], "left_anti").select("conv_id", "pos", "tool_call_id", "name")


def conversation_stats(messages: DataFrame) -> DataFrame:
    role = F.col("role")
    agg = distinct_messages(messages).groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        *[F.count_if(role == r).alias(f"n_{r}") for r in ("system", "user", "assistant", "tool")],
        F.sum(F.coalesce(F.size("tool_calls"), F.lit(0))).cast("long").alias("n_tool_calls"),
        F.sum(F.coalesce(F.char_length("content"), F.lit(0))).cast("long").alias("n_chars"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )
    return agg.withColumn("has_gaps", F.col("last_pos") - F.col("first_pos") + 1 > F.col("n_messages"))


def route_conversations(messages: DataFrame) -> DataFrame:
    """``continue`` when the last message asks for tools, else ``end``."""
    last = distinct_messages(messages).groupBy("conv_id").agg(
        F.max(F.struct("pos", "role", "tool_calls")).alias("m")
    )
    return last.select(
        "conv_id", F.col("m.pos").alias("last_pos"), F.col("m.role").alias("last_role"),
        F.when(_has_calls(F.col("m.tool_calls")), "continue").otherwise("end").alias("route"),
    )


def prepend_system_prompt(messages: DataFrame, profiles: list[Profile]) -> DataFrame:
    """Each profile's model input: its system prompt at pos -1, then the stored messages."""
    m = for_each_profile(distinct_messages(messages).select("conv_id", "pos", "role", "content"), profiles)
    body = m.select("profile", "conv_id", "pos", "role", "content")
    with_prompt = [p for p in profiles if p.prompt]
    if not with_prompt:
        return body
    convs = distinct_messages(messages).select("conv_id").distinct()
    heads = for_each_profile(convs, with_prompt).select(
        "profile", "conv_id", F.lit(-1).cast("long").alias("pos"), F.lit("system").alias("role"),
        F.col("prompt").alias("content"),
    )
    return body.unionByName(heads)


def build_eval_requests(messages: DataFrame) -> DataFrame:
    """One request per user turn: the history up to it, and the next plain assistant answer."""
    m = distinct_messages(messages).select("conv_id", "pos", "role", "content", "tool_calls")
    w = Window.partitionBy("conv_id").orderBy("pos")
    history = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = w.rowsBetween(1, Window.unboundedFollowing)
    plain_answer = (F.col("role") == "assistant") & ~_has_calls(F.col("tool_calls"))
    m = m.select(
        "*",
        F.collect_list(F.struct("role", "content")).over(history).alias("messages"),
        F.min(F.when(F.col("role") == "user", F.col("pos"))).over(later).alias("next_user"),
        F.min(F.when(plain_answer, F.struct("pos", "content"))).over(later).alias("answer"),
    )
    expected = F.when(
        F.col("answer").isNotNull() & (F.col("next_user").isNull() | (F.col("answer.pos") < F.col("next_user"))),
        F.col("answer.content"),
    )
    return m.filter(F.col("role") == "user").select(
        "conv_id", "pos", F.size("messages").cast("int").alias("n_messages"), "messages",
        expected.alias("expected_response"),
    )


def append_messages(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Append new messages after each conversation's last stored message.

    An update gets pos = (greatest state pos of its conversation, or -1) + its
    rank among that conversation's updates by original pos.
    """
    cols = ["conv_id", "pos", "role", "content", "tool_call_id", "name"]
    last = state.groupBy("conv_id").agg(F.max("pos").alias("last_pos"))
    # Rank among the conversation's updates by original pos, sliced by pos so
    # one very long conversation is ranked by several tasks.
    slice_of = F.floor(F.col("pos") / F.lit(APPEND_SLICE_POSITIONS)).cast("long")
    ranked = number_within(updates.select(*cols), "conv_id", slice_of, ["pos"], "rank")
    upd = ranked.join(last, "conv_id", "left")
    new_pos = F.coalesce(F.col("last_pos"), F.lit(-1)) + F.col("rank")
    appended = upd.select(
        "conv_id", new_pos.cast("long").alias("pos"), "role", "content", "tool_call_id", "name",
        F.lit("update").alias("source"),
    )
    return state.select(*cols, F.lit("state").alias("source")).unionByName(appended)


# Agent output events.

_MESSAGE_SCHEMA = (
    "type string, content string, tool_calls array<struct<id string, name string, args string>>, "
    "tool_call_id string, name string"
)


def _render_event_message(text: Column, patterns: Column) -> Column:
    m = F.from_json(text, _MESSAGE_SCHEMA)
    t = m["type"]
    role = F.when(t == "human", "user").when(t == "ai", "assistant").when(t == "tool", "tool").otherwise(t)
    rendered = render_message(role, m["content"], m["tool_calls"], m["tool_call_id"], m["name"], patterns)
    return F.concat(F.coalesce(rendered, F.lit("")), F.lit(NL + NL))


def _node_entries(text: Column) -> Column:
    # Key, value and is_list of each entry. Values lose their quotes when read as text, so
    # their kinds are read beside them: a string is no list, even if it holds one.
    none = F.from_json(F.lit("{}"), "map<string,variant>")
    kinds = F.map_values(F.coalesce(F.from_json(text, "map<string,variant>"), none))

    def entry(kv: Column, kind: Column) -> Column:
        is_list = F.coalesce(F.schema_of_variant(kind).startswith("ARRAY"), F.json_array_length(kv["value"]).isNotNull())
        return F.struct(kv["key"].alias("key"), kv["value"].alias("value"), is_list.alias("is_list"))

    return F.zip_with(F.map_entries(F.from_json(text, "map<string,string>")), kinds, entry)


def agent_event_pieces(events: DataFrame, profile: Profile) -> DataFrame:
    """Text chunks of agent output events under one profile, keyed by their place.

    A snapshot (top-level ``messages``) yields each of its messages; a node
    update yields, per node and key in written order, each list element as a
    rendered message, or a non-list value as its text with nothing appended.
    """
    patterns = _patterns_literal(profile.tool_patterns)
    ev = events.select("conv_id", "event_pos", F.from_json("event", "map<string,string>").alias("ev"))
    snap = ev.filter(F.map_contains_key("ev", "messages")).select(
        "conv_id", "event_pos", F.lit(0).alias("node_pos"), F.lit(0).alias("key_pos"),
        F.posexplode(F.from_json(F.col("ev")["messages"], "array<string>")).alias("elem_pos", "text"),
        F.lit(True).alias("is_message"),
    )
    nodes = ev.filter(~F.map_contains_key("ev", "messages")).select(
        "conv_id", "event_pos", F.posexplode(F.map_entries("ev")).alias("node_pos", "node")
    )
    keys = nodes.select(
        "conv_id", "event_pos", "node_pos",
        F.posexplode(_node_entries(F.col("node.value"))).alias("key_pos", "kv"),
    )
    lists = keys.filter("kv.is_list").select(
        "conv_id", "event_pos", "node_pos", "key_pos",
        F.posexplode(F.from_json(F.col("kv.value"), "array<string>")).alias("elem_pos", "text"),
        F.lit(True).alias("is_message"),
    )
    scalars = keys.filter(~F.coalesce("kv.is_list", F.lit(False))).select(
        "conv_id", "event_pos", "node_pos", "key_pos", F.lit(0).alias("elem_pos"),
        F.coalesce(F.col("kv.value"), F.lit("null")).alias("text"), F.lit(False).alias("is_message"),
    )
    pieces = snap.unionByName(lists).unionByName(scalars)
    chunk = F.when(F.col("is_message"), _render_event_message(F.col("text"), patterns)).otherwise(F.col("text"))
    return pieces.select(
        "conv_id", "event_pos", "node_pos", "key_pos", "elem_pos", chunk.alias("chunk")
    )


# Events per slice when numbering one run's chunks.
CHUNK_SLICE_EVENTS = 64


def number_chunks(pieces: DataFrame) -> DataFrame:
    """Number each run's chunks 0, 1, ... by (event_pos, node, key, element).

    Chunks are numbered inside (run, slice of event positions) and shifted by
    the chunk count of the run's earlier slices, from a one-row-per-slice
    summary, so one very long run is numbered by many tasks.
    """
    slice_of = F.floor(F.col("event_pos") / F.lit(CHUNK_SLICE_EVENTS)).cast("long")
    numbered = number_within(pieces, "conv_id", slice_of, ["event_pos", "node_pos", "key_pos", "elem_pos"], "n")
    return numbered.select("conv_id", (F.col("n") - 1).cast("int").alias("chunk_pos"), "chunk")


def flatten_agent_events(events: DataFrame, profile: Profile) -> DataFrame:
    """Ordered text chunks of agent output events under one profile.

    Each event is flattened on its own (so the work also runs on a stream);
    chunk numbers follow event_pos, whatever the arrival order. The pieces are
    checkpointed so the events are parsed once for the numbering and its
    per-slice summary.
    """
    pieces = agent_event_pieces(events, profile)
    checkpoint_root(pieces.sparkSession)
    return number_chunks(pieces.checkpoint())


def assemble_responses(chunks: DataFrame) -> DataFrame:
    """One assistant response per run: its chunks concatenated in order."""
    parts = F.array_sort(F.collect_list(F.struct("chunk_pos", "chunk")))
    agg = chunks.groupBy("conv_id").agg(parts.alias("parts"))
    return agg.select(
        "conv_id", F.lit("assistant").alias("role"),
        F.array_join(F.transform("parts", lambda x: F.coalesce(x["chunk"], F.lit(""))), "").alias("content"),
        F.size("parts").cast("int").alias("n_chunks"),
    )
