"""Conversation jobs over stored chat messages, agent events and agent settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators import conversations as cv
from logtrail.sources.tables import read_table

OPS_PROFILE = "ops"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def _profiles(spark: SparkSession, data_dir: str) -> list[cv.Profile]:
    return cv.load_profiles(read_table(spark, data_dir, "agent_settings"))


def profile(spark: SparkSession, data_dir: str, name: str = OPS_PROFILE) -> cv.Profile:
    for p in cv.load_profiles(read_table(spark, data_dir, "agent_settings").filter(F.col("profile") == name).limit(1)):
        return p
    raise KeyError(f"no agent profile named {name!r}")


def match_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each profile's patterns admit each tool call."""
    return cv.match_tool_calls(_messages(spark, data_dir), _profiles(spark, data_dir))


def render_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant tool calls rendered for a chat front end, per profile."""
    return cv.render_tool_calls(_messages(spark, data_dir), _profiles(spark, data_dir))


def render_tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool result messages rendered for a chat front end, per profile."""
    return cv.render_tool_results(_messages(spark, data_dir), _profiles(spark, data_dir))


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message rendered to display text, per profile."""
    return cv.render_messages(_messages(spark, data_dir), _profiles(spark, data_dir))


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display transcript per conversation under the ops profile."""
    rendered = cv.render_messages(_messages(spark, data_dir), [profile(spark, data_dir)])
    return cv.transcripts(rendered)


def tool_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, conversations, answered and pending calls per tool name."""
    return cv.tool_usage_summary(_messages(spark, data_dir), profile(spark, data_dir))


def pending_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool calls that never received a result."""
    return cv.pending_tool_calls(_messages(spark, data_dir))


def orphan_tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool results that answer no call of their conversation."""
    return cv.orphan_tool_results(_messages(spark, data_dir))


def conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts by role, tool calls, text volume and numbering gaps per conversation."""
    return cv.conversation_stats(_messages(spark, data_dir))


def route_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each conversation must run tools next or is finished."""
    return cv.route_conversations(_messages(spark, data_dir))


def prepend_system_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's model input with its system prompt first."""
    return cv.prepend_system_prompt(_messages(spark, data_dir), _profiles(spark, data_dir))


def build_eval_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation requests from stored conversations, one per user turn."""
    return cv.build_eval_requests(_messages(spark, data_dir))


def flatten_agent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent output events flattened into ordered text chunks (ops profile)."""
    return cv.flatten_agent_events(read_table(spark, data_dir, "agent_events"), profile(spark, data_dir))


def assemble_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chat-style response per agent run."""
    return cv.assemble_responses(flatten_agent_events(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

_MSG = "(SELECT DISTINCT ON (conv_id, pos) * FROM chat_messages)"
_Q = "coalesce(to_json({x})::VARCHAR, 'null')"


def _q(x: str) -> str:
    return _Q.format(x=x)


def _match(name: str, patterns: str) -> str:
    conv = "replace(p, '.', '__')"
    one = (f"{name} = {conv} OR (contains({conv}, '*') AND "
           f"starts_with({name}, left({conv}, greatest(length({conv}) - 1, 0))))")
    return f"coalesce({name} IS NOT NULL AND len(list_filter({patterns}, lambda p: {one})) > 0, false)"


def _render_call(c: str, patterns: str) -> str:
    matched = (f"'<tool_call>{{' || chr(10) || '  \"id\": ' || {_q(c + '.id')} || ',' || chr(10) || "
               f"'  \"name\": ' || {_q(c + '.name')} || ',' || chr(10) || '  \"arguments\": ' || "
               f"{_q('coalesce(' + c + '.args, ' + repr('{}') + ')')} || chr(10) || '}}</tool_call>'")
    plain = (f"'{{\"id\":' || {_q(c + '.id')} || ',\"name\":' || {_q(c + '.name')} || ',\"args\":' || "
             f"{_q(c + '.args')} || '}}'")
    return f"CASE WHEN {_match(c + '.name', patterns)} THEN {matched} ELSE {plain} END"


def _render_calls(patterns: str) -> str:
    return f"array_to_string(list_transform(tool_calls, lambda c: {_render_call('c', patterns)}), '')"


def _render_result(patterns: str) -> str:
    matched = (f"'<tool_call_result>{{' || chr(10) || '  \"id\": ' || {_q('tool_call_id')} || ',' || chr(10) || "
               f"'  \"content\": ' || {_q('content')} || chr(10) || '}}</tool_call_result>'")
    plain = (f"'{{\"tool_call_id\":' || {_q('tool_call_id')} || ',\"name\":' || {_q('name')} || "
             f"',\"content\":' || {_q('content')} || '}}'")
    return f"CASE WHEN {_match('name', patterns)} THEN {matched} ELSE {plain} END"


def _render_message(patterns: str) -> str:
    return (f"CASE WHEN role = 'tool' THEN {_render_result(patterns)} "
            f"WHEN role = 'assistant' AND coalesce(len(tool_calls) > 0, false) THEN {_render_calls(patterns)} "
            f"WHEN role IN ('user', 'assistant') THEN content "
            f"ELSE '{{\"role\":' || {_q('role')} || ',\"content\":' || {_q('content')} || '}}' END")


MATCH_TOOL_CALLS_SQL = f"""
WITH c AS (SELECT conv_id, pos, (unnest(generate_series(0, len(tool_calls) - 1)))::INT AS call_index,
                  unnest(tool_calls) AS call FROM {_MSG} WHERE len(tool_calls) > 0)
SELECT s.profile, c.conv_id, c.pos, c.call_index, c.call.id AS call_id, c.call.name AS name,
       {_match('c.call.name', 's.tool_patterns')} AS matched
FROM c, agent_settings s
"""

RENDER_TOOL_CALLS_SQL = f"""
SELECT s.profile, m.conv_id, m.pos, {_render_calls('s.tool_patterns')} AS rendered
FROM {_MSG} m, agent_settings s WHERE m.role = 'assistant' AND len(m.tool_calls) > 0
"""

RENDER_TOOL_RESULTS_SQL = f"""
SELECT s.profile, m.conv_id, m.pos, {_render_result('s.tool_patterns')} AS rendered
FROM {_MSG} m, agent_settings s WHERE m.role = 'tool'
"""

RENDER_MESSAGES_SQL = f"""
SELECT s.profile, m.conv_id, m.pos, m.role, {_render_message('s.tool_patterns')} AS rendered
FROM {_MSG} m, agent_settings s
"""

CONVERSATION_TRANSCRIPTS_SQL = f"""
WITH r AS ({RENDER_MESSAGES_SQL})
SELECT conv_id, count(*)::INT AS n_messages,
       string_agg(coalesce(rendered, '') || chr(10) || chr(10), '' ORDER BY pos) AS transcript
FROM r WHERE profile = 'ops' GROUP BY conv_id
"""

_CALLS = f"""(SELECT conv_id, pos, (unnest(generate_series(0, len(tool_calls) - 1)))::INT AS call_index,
       unnest(tool_calls) AS call FROM {_MSG} WHERE role = 'assistant' AND len(tool_calls) > 0)"""
_ANSWERED = f"""(SELECT c.*, c.call.id AS call_id, c.call.name AS name,
       EXISTS (SELECT 1 FROM {_MSG} t WHERE t.role = 'tool' AND t.conv_id = c.conv_id
               AND t.tool_call_id = c.call.id) AS answered FROM {_CALLS} c)"""

TOOL_USAGE_SUMMARY_SQL = f"""
SELECT a.name, count(*)::BIGINT AS n_calls, count(DISTINCT conv_id)::BIGINT AS n_conversations,
       count(*) FILTER (WHERE answered)::BIGINT AS n_answered,
       count(*) FILTER (WHERE NOT answered)::BIGINT AS n_pending,
       {_match('a.name', '(SELECT tool_patterns FROM agent_settings WHERE profile = ' + repr('ops') + ')')} AS matched_ops
FROM {_ANSWERED} a GROUP BY a.name
"""

PENDING_TOOL_CALLS_SQL = f"""
SELECT a.conv_id, a.pos, a.call_index, a.call_id, a.name,
       a.pos = (SELECT max(pos) FROM chat_messages m WHERE m.conv_id = a.conv_id) AS is_last
FROM {_ANSWERED} a WHERE NOT answered
"""

ORPHAN_TOOL_RESULTS_SQL = f"""
SELECT conv_id, pos, tool_call_id, name FROM {_MSG} t
WHERE role = 'tool' AND (tool_call_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM (SELECT conv_id, unnest(tool_calls).id AS id FROM chat_messages) c
  WHERE c.conv_id = t.conv_id AND c.id = t.tool_call_id))
"""

CONVERSATION_STATS_SQL = f"""
SELECT conv_id, count(*)::BIGINT AS n_messages,
  count(*) FILTER (WHERE role = 'system')::BIGINT AS n_system, count(*) FILTER (WHERE role = 'user')::BIGINT AS n_user,
  count(*) FILTER (WHERE role = 'assistant')::BIGINT AS n_assistant, count(*) FILTER (WHERE role = 'tool')::BIGINT AS n_tool,
  coalesce(sum(len(tool_calls)), 0)::BIGINT AS n_tool_calls, coalesce(sum(length(content)), 0)::BIGINT AS n_chars,
  min(pos) AS first_pos, max(pos) AS last_pos, max(pos) - min(pos) + 1 > count(*) AS has_gaps
FROM {_MSG} GROUP BY conv_id
"""

ROUTE_CONVERSATIONS_SQL = f"""
SELECT conv_id, pos AS last_pos, role AS last_role,
       CASE WHEN coalesce(len(tool_calls) > 0, false) THEN 'continue' ELSE 'end' END AS route
FROM {_MSG} QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY pos DESC) = 1
"""

PREPEND_SYSTEM_PROMPT_SQL = f"""
SELECT s.profile, m.conv_id, m.pos, m.role, m.content FROM {_MSG} m, agent_settings s
UNION ALL
SELECT s.profile, c.conv_id, -1::BIGINT, 'system', s.prompt
FROM (SELECT DISTINCT conv_id FROM chat_messages) c, agent_settings s WHERE s.prompt IS NOT NULL AND s.prompt <> ''
"""

BUILD_EVAL_REQUESTS_SQL = f"""
WITH m AS (SELECT * FROM {_MSG}),
u AS (SELECT * FROM m WHERE role = 'user')
SELECT u.conv_id, u.pos,
  (SELECT count(*) FROM m h WHERE h.conv_id = u.conv_id AND h.pos <= u.pos)::INT AS n_messages,
  (SELECT list({{'role': h.role, 'content': h.content}} ORDER BY h.pos) FROM m h
     WHERE h.conv_id = u.conv_id AND h.pos <= u.pos) AS messages,
  (SELECT a.content FROM m a WHERE a.conv_id = u.conv_id AND a.pos > u.pos AND a.role = 'assistant'
     AND coalesce(len(a.tool_calls), 0) = 0
     AND a.pos < coalesce((SELECT min(n.pos) FROM m n WHERE n.conv_id = u.conv_id AND n.pos > u.pos
                           AND n.role = 'user'), 9223372036854775807)
     ORDER BY a.pos LIMIT 1) AS expected_response
FROM u
"""
