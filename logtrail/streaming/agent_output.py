"""Agent output rendered continuously: events arrive as a stream, chunks are appended.

Flattening an event needs nothing but the event, so the stream is stateless;
chunk numbers are assigned when the appended pieces are read, by event_pos,
so any arrival order gives the same numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtrail.operators.conversations import Profile, agent_event_pieces, number_chunks
from logtrail.streaming.common import append_stream, read_table_stream


def run_agent_output(spark: SparkSession, events_path: str, profile: Profile, out: str, checkpoint: str) -> DataFrame:
    """Append the chunks of every unseen event to ``out``; returns the numbered chunks."""
    append_stream(agent_event_pieces(read_table_stream(spark, events_path), profile), out, checkpoint)
    return number_chunks(spark.read.parquet(out))
