"""Conversations as training text, assembled column by column.

Every turn becomes ``<s>role``, a line break, the text and ``</s>``. A control
string inside a text gets a backslash before its closing bracket, one more if it has
some already, so taking one away gives the text back. In a role, line breaks and
backslashes are written as ``\\n`` and ``\\\\`` besides. A batch of conversations is
assembled without a loop over its turns: segment lengths give cumulative offsets,
and headers, texts and ends are copied into one buffer at scatter indices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Control strings as they can stand inside a text, with any backslashes of their own.
CONTROL = r"(</?s\\*|\[/?INST\\*)([>\]])"
_ESCAPED = r"(</?s\\*|\[/?INST\\*)\\([>\]])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _on_one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _on_its_lines(role: Column) -> Column:
    """The role that ``_on_one_line`` was given: between doubled backslashes, a single one stands for a line break."""
    parts = F.split(role, r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy ``length[i]`` bytes from ``data[start[i]:]`` to ``out[to[i]:]``, for all i at once."""
    before = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(before, length)
    out[np.repeat(to, length) + within] = data[np.repeat(start, length) + within]


def _characters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """UTF-8 characters of ``data`` before each of ``bounds``."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Format a batch of conversations, given as lists of (header, text, learn).

    Returns the formatted texts and, for each, the stretches to learn from as
    (start, end) in characters of the formatted text.
    """
    flat = turns.flatten()
    n, of = len(flat), np.asarray(turns.offsets) - turns.offsets[0].as_py()
    parts = [pc.cast(flat.field(k), pa.large_string()) for k in (0, 1)]
    end = np.frombuffer(CLOSE.encode(), np.uint8)
    sizes = np.stack([*(pc.binary_length(p).to_numpy(zero_copy_only=False).astype(np.int64) for p in parts), np.full(n, len(end))], 1)
    stops = np.cumsum(sizes.ravel()).reshape(n, 3)
    starts = stops - sizes
    out = np.empty(int(stops[-1, 2]) if n else 0, np.uint8)
    for k, part in enumerate(parts):
        buffers = part.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[part.offset : part.offset + n + 1] if n else np.zeros(1, np.int64)
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
        _copy(out, starts[:, k], data, offsets[:-1], sizes[:, k])
    _copy(out, starts[:, 2], end, np.zeros(n, np.int64), sizes[:, 2])

    bounds = np.concatenate([[0], stops[:, 2]])[of] if n else np.zeros(len(of), np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(turns), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])
    learn = np.flatnonzero(flat.field(2).to_numpy(zero_copy_only=False)) if n else np.zeros(0, np.int64)
    conversation = np.searchsorted(of, learn, side="right") - 1
    base = _characters(out, bounds)[conversation]
    spans = pa.StructArray.from_arrays(
        [pa.array(_characters(out, side[learn, 1]) - base, pa.int64()) for side in (starts, stops)], names=["start", "end"]
    )
    counts = np.bincount(conversation, minlength=len(turns))
    return texts, pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), spans)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the stretches that a model learns from.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of turn (null
    first), then role and text; repeated rows all stay. A null role or text counts as
    empty, and rows with a null conv_id form one conversation. Returns conv_id,
    formatted, and loss_spans: (start, end) in characters of ``formatted`` for the
    text of every ``learn_from`` turn. A conversation is one value, so it has to fit
    in a task's memory.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(
        F.concat(F.lit(OPEN), escaped(_on_one_line(role)), F.lit("\n")).alias("header"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
        (role == learn_from).alias("learn"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", turn.alias("of")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = assemble(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts.cast(pa.string()), spans], names=["conv_id", "formatted", "loss_spans"])

    return grouped.select("conv_id", F.col("turns.of").alias("turns")).mapInArrow(
        run, f"conv_id {dict(turns.dtypes)['conv_id']}, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover turns and learnt texts from formatted conversations.

    Returns conv_id, turns (role and text of each), learnt (the text inside each loss
    span, in order) and formatted_chars.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            learnt = [[t[s["start"] : s["end"]] for s in spans] for t, spans in zip(texts, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(learnt, pa.list_(pa.string()))], names=["conv_id", "formatted", "learnt"]
            )

    def turn(written: Column) -> Column:
        header = F.substring_index(written, "\n", 1)
        role = F.substring(header, F.lit(len(OPEN) + 1), F.length(header))
        text = F.substring(written, F.length(header) + 2, F.length(written))
        return F.struct(_on_its_lines(unescaped(role)).alias("role"), unescaped(text).alias("text"))

    kind = dict(formatted.dtypes)["conv_id"]
    rows = formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(cut, f"conv_id {kind}, formatted string, learnt array<string>")
    written = F.split("formatted", CLOSE, -1)
    return rows.select(
        "conv_id",
        F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn).alias("turns"),
        F.transform("learnt", unescaped).alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
