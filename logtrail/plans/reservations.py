"""Reservation trace jobs over the pasted trace payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators import reservations as rv
from logtrail.operators.conversations import distinct_messages
from logtrail.session import checkpoint_root
from logtrail.sources.tables import overwrite_table, read_table

QUARANTINE_TABLE = "payload_quarantine"


def _exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.explode_payloads(read_table(spark, data_dir, "reservation_payloads"))


def _records(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    # ``shared``: the job reads the records in two or more branches (timeline
    # and pairs, say); they are parsed once and checkpointed instead of every
    # branch parsing every payload again.
    records = rv.trace_records(_exploded(spark, data_dir))
    if not shared:
        return records
    checkpoint_root(spark)
    return records.checkpoint()


def explode_trace_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trace record, doubled commas repaired, unreadable payloads flagged."""
    return _exploded(spark, data_dir)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str, table: str | None = QUARANTINE_TABLE) -> DataFrame:
    """Status of every payload; null, empty and invalid ones are written to ``table``."""
    status = rv.payload_status(read_table(spark, data_dir, "reservation_payloads"))
    if table:
        overwrite_table(status.filter(F.col("status").isin("null", "empty", "invalid")), table)
    return status


def profile_trace_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations, systems, components, message kinds and populated fields per payload."""
    return rv.profile_payloads(_exploded(spark, data_dir))


def lookup_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace records of every reservation named as #id in a chat question."""
    return rv.lookup_reservations(read_table(spark, data_dir, "chat_messages"), _records(spark, data_dir))


def reservation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reservation's records numbered as ordered steps."""
    return rv.reservation_timeline(_records(spark, data_dir, shared=True))


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed HTTP access lines of the traces."""
    return rv.access_lines(_records(spark, data_dir))


def subscriber_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers each reservation was published to, first publish time and publisher."""
    return rv.subscriber_fanout(_records(spark, data_dir))


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures, last status, delay and outcome per reservation and subscriber."""
    return rv.delivery_outcomes(_records(spark, data_dir))


def _explained(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _records(spark, data_dir, shared=True)
    return rv.explain_reservations(rv.reservation_timeline(records), rv.delivery_outcomes(records))


def explain_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to each reservation: steps as text and a delivery verdict."""
    return _explained(spark, data_dir).select(
        "reservationId", "n_steps", "steps", "n_subscribers", "n_delivered", "verdict"
    )


def shared_trace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace tokens shared by several reservations."""
    return rv.shared_trace_tokens(_records(spark, data_dir))


def subscriber_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery outcomes per subscriber."""
    return rv.subscriber_summary(delivery_outcomes(spark, data_dir))


def publisher_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery outcomes per publisher."""
    return rv.publisher_summary(rv.delivery_outcomes(_records(spark, data_dir), with_publisher=True))


def stuck_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that never succeeded and how long they have waited."""
    records = _records(spark, data_dir, shared=True)
    return rv.stuck_deliveries(rv.delivery_outcomes(records), records)


def reservation_verdict_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations per day and delivery verdict."""
    return rv.verdict_daily(_explained(spark, data_dir))


def reservation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """First trace record to last successful delivery, per reservation."""
    records = _records(spark, data_dir, shared=True)
    return rv.reservation_latency(rv.reservation_timeline(records), rv.delivery_outcomes(records))


def delivery_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail delivery-call response times per subscriber."""
    calls = parse_access_lines(spark, data_dir).filter(F.col("subscriberCode").isNotNull())
    return rv.latency_percentiles(calls, "subscriberCode", "response_ms", "n_calls")


def answer_reservation_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and steps for every reservation named in a chat question."""
    return rv.answer_questions(read_table(spark, data_dir, "chat_messages"), _explained(spark, data_dir))


def subscriber_retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: deliveries whose first attempt failed and how many were recovered."""
    return rv.retry_effectiveness(_records(spark, data_dir, shared=True))


def ground_reservation_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input for questions about reservations, with the log records of those named."""
    messages = distinct_messages(read_table(spark, data_dir, "chat_messages"))
    return rv.ground_questions(messages, _records(spark, data_dir))


def complete_eval_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation set, with answers from the traces where questions about reservations lack one."""
    return rv.complete_expectations(read_table(spark, data_dir, "eval_requests"), _explained(spark, data_dir))
