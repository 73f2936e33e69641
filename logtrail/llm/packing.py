"""Best-fit packing of token pieces into sequences of a fixed length.

Which pieces share a sequence depends on their lengths alone, so the plan is made
from the number of pieces of each length: at most ``capacity`` counts, however
many documents there are. Pieces are then numbered within their length and read
their place off the plan; neither texts nor piece rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.functions.numbering import number_within
from logtrail.llm.segments import SegmentStore
from logtrail.session import checkpoint_root

#: Characters that Python's str.split() takes for white space and the tokenizer doesn't.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordTokenizer:
    """Token ids, as little-endian unsigned 32-bit bytes, of a tokenizer whose tokens never span white space.

    Equal to encoding the whole text with the tokenizer file at ``path``. Texts in
    Latin-1 are lower-cased first, as the tokenizer itself does, so that a word at
    the start of a sentence shares its entry.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._words = SegmentStore(self._word, limit=1_000_000)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self._tokenizer.model.tokenize(word.lower())]
        elif word[-1:] in (",", ".") and word[:-1].isascii() and word[:-1].isalpha():
            return self._words[word[:-1]] + self._words[word[-1]]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _NOT_SPACE):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        try:
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    ``documents`` needs doc_id and text; a null text counts as empty, and every
    document ends with ``end_id``. Returns doc_id, piece (from 0), start (ids of the
    document before the piece), length, and ids (little-endian unsigned 32-bit).
    Only documents longer than ``capacity`` are cut; their last piece may be shorter.
    ``tokenizer_path`` must be readable on the executors.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = tokenizer.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for column, value in zip(columns, (doc_id, piece, at // 4, len(part) // 4, part), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def _fill(counts: np.ndarray, first: int, gap: int) -> dict[int, int] | None:
    """Up to three available lengths that add up to exactly ``gap`` beside one piece of ``first``."""
    left = counts.copy()
    left[first] -= 1
    there = left > 0
    if there[gap]:
        return {gap: 1}

    def pair(total: int) -> list[int] | None:
        both = np.flatnonzero(there[:total] & there[total:0:-1])
        for a in both[::-1][: len(both) // 2 + 1]:
            if a != total - a or left[a] > 1:
                return [int(a), int(total - a)]
        return None

    if found := pair(gap):
        return _tally(found)
    sums = np.convolve(there[: gap + 1].astype(np.float32), there[: gap + 1].astype(np.float32))[: gap + 1] > 0.5
    for a in np.flatnonzero(there[:gap] & sums[gap:0:-1])[::-1]:
        if (two := pair(gap - int(a))) and all(left[k] >= n for k, n in _tally([int(a), *two]).items()):
            return _tally([int(a), *two])
    return None


def _tally(lengths: list[int]) -> dict[int, int]:
    return {k: lengths.count(k) for k in lengths}


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Decide which lengths share a sequence.

    ``counts`` gives the pieces of each length from 1 to ``capacity``. The longest
    piece left opens a sequence; one, two or three lengths that fill its gap exactly
    complete it, or else the longest pieces that still fit (best fit). That
    combination is used for as many sequences as the counts allow, which uses up at
    least one length, so there are at most ``capacity`` combinations.

    Returns runs (length, first_rank, per_sequence, n_pieces, first_sequence,
    offset): the pieces of that length ranked from first_rank on go, per_sequence
    at a time and from offset on, into the sequences from first_sequence on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequences, runs = np.zeros_like(left), 0, []
    for first in range(capacity, 0, -1):
        while left[first] > 0:
            gap = capacity - first
            combination = {first: 1}
            if gap:
                exact = _fill(left, first, gap)
                if exact is None:
                    exact, room, upto = {}, gap, gap
                    while room > 0 and len(fits := np.flatnonzero(left[: min(room, upto) + 1])):
                        length = int(fits[-1])
                        n = min(room // length, int(left[length]) - (length == first))
                        if n > 0:
                            exact[length] = n
                        room, upto = room - n * length, length - 1
                for length, n in exact.items():
                    combination[length] = combination.get(length, 0) + n
            times = min(int(left[k]) // n for k, n in combination.items())
            offset = 0
            for length, n in combination.items():
                runs.append((length, int(used[length]), n, n * times, sequences, offset))
                used[length] += n * times
                left[length] -= n * times
                offset += n * length
            sequences += times
    return runs


def pack(pieces: DataFrame, capacity: int = 2048, slices: int = 256) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, and any others).

    Every length must lie between 1 and ``capacity``. ``slices`` spreads the
    numbering of one length, which may hold most pieces, over that many groups.
    An empty table gives an empty table; repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, _from long, _per long, _n long, _sequence long, _offset long",
    )
    plan = runs.groupBy("length").agg(F.collect_list(F.struct("_from", "_per", "_n", "_sequence", "_offset")).alias("_runs"))
    ranked = number_within(
        pieces, "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)), ["doc_id", "piece"], "_rank"
    ).withColumn("_rank", F.col("_rank") - 1)
    run = F.filter("_runs", lambda r: (r["_from"] <= F.col("_rank")) & (F.col("_rank") < r["_from"] + r["_n"]))[0]
    nth = F.col("_rank") - F.col("_run._from")
    return (
        ranked.join(F.broadcast(plan), "length")  # at most ``capacity`` rows
        .withColumn("_run", run)
        .withColumn("sequence_id", F.col("_run._sequence") + F.floor(nth / F.col("_run._per")))
        .withColumn("offset", F.col("_run._offset") + nth % F.col("_run._per") * F.col("length"))
        .drop("_runs", "_run", "_rank")
    )
