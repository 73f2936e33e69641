"""Reservation jobs checked with SQL over independently parsed records.

The payloads are parsed in plain Python (``brute_explode``); DuckDB then
states every downstream job over those records, and each Spark job must hold
exactly the same rows.
"""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from logtrail.plans import reservations as plans
from tests.conftest import normalized_rows
from tests.test_reservations import brute_explode

FIELDS = ["payload_id", "seq", "reservationId", "system", "component", "publisherCode", "publisherHotelCode",
          "subscriberCodes", "subscriberCode", "subscriberHotelCode", "statusCode", "time", "traceToken", "msg",
          "parse_error"]

RECORDS = """
CREATE VIEW records AS
SELECT arg_min(payload_id, (payload_id, seq)) AS payload_id, arg_min(seq, (payload_id, seq)) AS seq,
       reservationId, system, component, publisherCode, publisherHotelCode, subscriberCodes, subscriberCode,
       subscriberHotelCode, statusCode, time, traceToken, msg
FROM exploded WHERE NOT parse_error AND reservationId IS NOT NULL
GROUP BY ALL
"""

ACCESS = r"^([A-Z]+) (/[^ \t\n\x0B\f\r]*) ([0-9]{3}) ([0-9]+(\.[0-9]+)?)$"

TIMELINE = """
SELECT reservationId, row_number() OVER (PARTITION BY reservationId ORDER BY time ASC NULLS LAST, payload_id, seq)::INT
       AS step, time, system, component, msg, subscriberCode, payload_id, seq::INT AS seq
FROM records
"""

ACCESS_LINES = f"""
SELECT payload_id, seq::INT AS seq, reservationId, subscriberCode, time,
  regexp_extract(msg, '{ACCESS}', 1) AS method, regexp_extract(msg, '{ACCESS}', 2) AS path,
  regexp_extract(msg, '{ACCESS}', 3)::INT AS status, regexp_extract(msg, '{ACCESS}', 4)::DECIMAL(18,6) AS response_ms,
  statusCode::INT AS status_field
FROM records WHERE regexp_full_match(msg, '{ACCESS}')
"""

FANOUT = """
WITH p AS (SELECT reservationId, unnest(subscriberCodes) AS subscriberCode, publisherCode, time, payload_id, seq
           FROM records WHERE subscriberCodes IS NOT NULL)
SELECT reservationId, subscriberCode,
  arg_min(publisherCode, (time IS NULL, time, payload_id, seq)) AS publisherCode, min(time) AS published_at
FROM p WHERE subscriberCode IS NOT NULL AND subscriberCode <> '' GROUP BY 1, 2
"""

OUTCOMES = f"""
WITH f AS ({FANOUT}),
a AS ({ACCESS_LINES}),
att AS (
  SELECT f.reservationId, f.subscriberCode, count(a.seq) AS attempts,
         count(a.seq) FILTER (WHERE a.status NOT BETWEEN 200 AND 299) AS failures,
         arg_max(a.status, (a.time IS NOT NULL, a.time, a.payload_id, a.seq)) AS last_status,
         arg_max(a.response_ms, (a.time IS NOT NULL, a.time, a.payload_id, a.seq)) AS last_response_ms
  FROM f LEFT JOIN a ON a.reservationId = f.reservationId AND a.subscriberCode = f.subscriberCode
  GROUP BY 1, 2),
d AS (SELECT reservationId, subscriberCode, min(time) AS delivered_at FROM records
      WHERE msg = 'delivered reservation' GROUP BY 1, 2)
SELECT f.reservationId, f.subscriberCode, att.attempts::BIGINT AS attempts, att.failures::BIGINT AS failures,
  att.last_status, att.last_response_ms, f.published_at, d.delivered_at,
  trunc((epoch_us(d.delivered_at) - epoch_us(f.published_at)) / 1000.0)::BIGINT AS delay_ms_raw,
  CASE WHEN att.attempts = 0 THEN 'not_attempted'
       WHEN att.last_status NOT BETWEEN 200 AND 299 THEN 'failed'
       WHEN att.failures > 0 THEN 'delivered_after_retry' ELSE 'delivered' END AS outcome
FROM f JOIN att USING (reservationId, subscriberCode)
LEFT JOIN d USING (reservationId, subscriberCode)
"""

EXPLAIN = f"""
WITH t AS ({TIMELINE}), o AS ({OUTCOMES}),
s AS (SELECT reservationId, count(*)::INT AS n_steps,
        string_agg(step::VARCHAR || '. ' || coalesce(msg, 'null'), chr(10) ORDER BY step) AS steps FROM t GROUP BY 1),
p AS (SELECT reservationId, count(*) AS n, count(*) FILTER (WHERE outcome IN ('delivered', 'delivered_after_retry')) AS ok
      FROM o GROUP BY 1)
SELECT s.reservationId, n_steps, steps, coalesce(n, 0)::BIGINT AS n_subscribers, coalesce(ok, 0)::BIGINT AS n_delivered,
  CASE WHEN coalesce(n, 0) = 0 THEN 'not_published' WHEN ok = n THEN 'delivered' WHEN ok = 0 THEN 'undelivered'
       ELSE 'partial' END AS verdict
FROM s LEFT JOIN p USING (reservationId)
"""

SHARED = """
SELECT traceToken, count(DISTINCT reservationId)::BIGINT AS n_reservations,
  list_sort(list(DISTINCT reservationId)) AS reservation_ids, count(*)::BIGINT AS n_records
FROM records WHERE traceToken IS NOT NULL GROUP BY 1 HAVING count(DISTINCT reservationId) >= 2
"""

PROFILE = f"""
WITH e AS (SELECT * FROM exploded WHERE NOT parse_error AND seq IS NOT NULL),
f AS (
  SELECT payload_id, 'reservation' AS facet, reservationId AS value FROM e
  UNION ALL SELECT payload_id, 'system', system FROM e
  UNION ALL SELECT payload_id, 'component', component FROM e
  UNION ALL SELECT payload_id, 'message_kind', CASE WHEN regexp_full_match(msg, '{ACCESS}')
      THEN regexp_extract(msg, '{ACCESS}', 1) || ' ' || regexp_extract(msg, '{ACCESS}', 2) ELSE msg END FROM e
  UNION ALL SELECT payload_id, 'field', unnest(list_filter([
      CASE WHEN reservationId IS NOT NULL THEN 'reservationId' END, CASE WHEN system IS NOT NULL THEN 'system' END,
      CASE WHEN component IS NOT NULL THEN 'component' END, CASE WHEN publisherCode IS NOT NULL THEN 'publisherCode' END,
      CASE WHEN publisherHotelCode IS NOT NULL THEN 'publisherHotelCode' END,
      CASE WHEN subscriberCodes IS NOT NULL THEN 'subscriberCodes' END,
      CASE WHEN subscriberCode IS NOT NULL THEN 'subscriberCode' END,
      CASE WHEN subscriberHotelCode IS NOT NULL THEN 'subscriberHotelCode' END,
      CASE WHEN statusCode IS NOT NULL THEN 'statusCode' END, CASE WHEN time IS NOT NULL THEN 'time' END,
      CASE WHEN traceToken IS NOT NULL THEN 'traceToken' END, CASE WHEN msg IS NOT NULL THEN 'msg' END],
      lambda x: x IS NOT NULL)) FROM e)
SELECT payload_id, facet, value, count(*)::BIGINT AS n_rows FROM f WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

QUESTIONS = """
WITH q AS (SELECT DISTINCT ON (conv_id, pos) conv_id, pos, content FROM chat_messages
           WHERE role = 'user' AND content IS NOT NULL)
SELECT DISTINCT conv_id, pos, unnest(regexp_extract_all(content, '#([A-Za-z0-9_-]+)', 1)) AS reservation_id FROM q
"""

LOOKUP = f"""
WITH q AS ({QUESTIONS})
SELECT q.conv_id, q.pos, q.reservation_id, r.reservationId IS NOT NULL AS found, r.payload_id, r.seq::INT AS seq,
       r.time, r.msg, r.subscriberCode
FROM q LEFT JOIN records r ON r.reservationId = q.reservation_id
"""

ANSWERS = f"""
WITH q AS ({QUESTIONS}), x AS ({EXPLAIN})
SELECT q.conv_id, q.pos, q.reservation_id, coalesce(x.verdict, 'unknown') AS verdict, x.n_steps, x.steps
FROM q LEFT JOIN x ON x.reservationId = q.reservation_id
"""

SUBSCRIBERS = f"""
WITH o AS ({OUTCOMES})
SELECT subscriberCode, count(*)::BIGINT AS n_pairs,
  count(*) FILTER (WHERE outcome = 'delivered')::BIGINT AS delivered,
  count(*) FILTER (WHERE outcome = 'delivered_after_retry')::BIGINT AS delivered_after_retry,
  count(*) FILTER (WHERE outcome = 'failed')::BIGINT AS failed,
  count(*) FILTER (WHERE outcome = 'not_attempted')::BIGINT AS not_attempted,
  (count(*) FILTER (WHERE outcome IN ('delivered', 'delivered_after_retry')))::DOUBLE / count(*) AS success_rate,
  avg(delay_ms_raw) AS avg_delay_ms
FROM o GROUP BY 1
"""

PUBLISHERS = f"""
WITH o AS ({OUTCOMES}), f AS ({FANOUT})
SELECT f.publisherCode, count(DISTINCT o.reservationId)::BIGINT AS n_reservations, count(*)::BIGINT AS n_pairs,
  count(*) FILTER (WHERE outcome IN ('delivered', 'delivered_after_retry'))::BIGINT AS n_succeeded,
  count(*) FILTER (WHERE outcome = 'failed')::BIGINT AS n_failed,
  (count(*) FILTER (WHERE outcome IN ('delivered', 'delivered_after_retry')))::DOUBLE / count(*) AS success_rate
FROM o JOIN f USING (reservationId, subscriberCode) GROUP BY 1
"""

STUCK = f"""
WITH o AS ({OUTCOMES}), m AS (SELECT max(time) AS as_of FROM exploded WHERE NOT parse_error)
SELECT reservationId, subscriberCode, outcome, published_at, last_status, attempts,
  (epoch_us(m.as_of) - epoch_us(published_at)) / 3600000000.0 AS waiting_hours
FROM o, m WHERE outcome IN ('failed', 'not_attempted')
"""

VERDICT_DAILY = f"""
WITH x AS ({EXPLAIN}), f AS (SELECT reservationId, min(time) AS t FROM records GROUP BY 1)
SELECT CAST(t AS DATE) AS day, verdict, count(*)::BIGINT AS n_reservations FROM x JOIN f USING (reservationId) GROUP BY 1, 2
"""

LATENCY = f"""
WITH o AS ({OUTCOMES}), f AS (SELECT reservationId, min(time) AS first_time FROM records GROUP BY 1),
d AS (SELECT reservationId, max(delivered_at) AS last_delivered_at, count(*)::BIGINT AS n_delivered_pairs
      FROM o WHERE delivered_at IS NOT NULL GROUP BY 1)
SELECT reservationId, first_time, last_delivered_at,
  trunc((epoch_us(last_delivered_at) - epoch_us(first_time)) / 1000.0)::BIGINT AS end_to_end_ms, n_delivered_pairs
FROM f JOIN d USING (reservationId)
"""


@pytest.fixture(scope="module")
def con(spark, sf01):
    payloads = spark.read.parquet(f"{sf01}/reservation_payloads.parquet")
    rows = brute_explode([(r.payload_id, r.payload) for r in payloads.collect()])
    frame = pd.DataFrame(
        [dict(zip(FIELDS, [list(v) if isinstance(v, tuple) else v for v in r])) for r in rows], columns=FIELDS
    )
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    c.register("exploded_frame", frame)
    c.execute("""CREATE VIEW exploded AS SELECT payload_id::BIGINT AS payload_id, seq::INT AS seq, reservationId, system,
                 component, publisherCode, publisherHotelCode, subscriberCodes::VARCHAR[] AS subscriberCodes,
                 subscriberCode, subscriberHotelCode, statusCode::INT AS statusCode, time::TIMESTAMP AS time,
                 traceToken, msg, parse_error FROM exploded_frame""")
    c.execute(RECORDS)
    c.execute(f"CREATE VIEW chat_messages AS SELECT * FROM read_parquet('{sf01}/chat_messages.parquet')")
    return c


CASES = [
    ("reservation_timeline", TIMELINE),
    ("parse_access_lines", ACCESS_LINES),
    ("subscriber_fanout", FANOUT),
    ("explain_reservations", EXPLAIN),
    ("shared_trace_tokens", SHARED),
    ("profile_trace_payloads", PROFILE),
    ("lookup_reservations", LOOKUP),
    ("answer_reservation_questions", ANSWERS),
    ("subscriber_delivery_summary", SUBSCRIBERS),
    ("publisher_delivery_summary", PUBLISHERS),
    ("stuck_deliveries", STUCK),
    ("reservation_verdict_daily", VERDICT_DAILY),
    ("reservation_latency", LATENCY),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_job_equals_sql_over_python_parsed_records(spark, sf01, con, name, sql):
    df = getattr(plans, name)(spark, sf01)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert len(cols) == len(df.columns)
    got = normalized_rows(df.collect())
    assert got == normalized_rows(want)
