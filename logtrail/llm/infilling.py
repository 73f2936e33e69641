"""Fill-in-middle training texts: a document cut in three, with the middle moved to the end.

Cuts fall between tokens (a word with the white space before it, or white space at the
end) or between characters. Token ends are found in bytes, for a whole batch at once.
Bytes and characters are converted by a sparse index of exceptions: it records only where
multibyte characters are and how many bytes they have beyond one. Between exceptions,
which is everywhere in ASCII text, a position in bytes is one in characters plus a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts that hold one of these can't be cut, since they couldn't be told apart from cut ones.
MARKS = "<[PSM]>"
#: Texts are worked on together up to this many bytes; a longer one is worked on alone.
BLOCK = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class Exceptions:
    """Multibyte characters in UTF-8 ``data``: byte positions, and bytes beyond one before each of them."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        #: The same positions in characters.
        self.at_character = self.at - self.excess[:-1]

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """How many characters end before or at each byte position, which lies between characters."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        """The byte position of each position in characters."""
        return character + self.excess[np.searchsorted(self.at_character, character)]


def _token_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where tokens end; every text that isn't empty ends with one."""
    space = _SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    return np.flatnonzero(last) + 1


def cut_points(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where to cut texts that lie end to end in ``data``, with ``bounds`` between them.

    ``draws`` has two whole numbers for each text; modulo the number of possible cuts they
    give the cuts. Returns the number of units of each text and, in rows of (start, first cut,
    second cut), positions in bytes and in characters.
    """
    index = Exceptions(data)
    if unit == "token":
        ends = np.concatenate([[0], _token_ends(data, bounds)])
        before = np.searchsorted(ends[1:], bounds, side="right")
        units = np.diff(before)
        chosen = np.sort(draws % (units + 1)[:, None], axis=1)
        cuts = np.where(chosen == 0, bounds[:-1, None], ends[before[:-1, None] + chosen])
        places = np.concatenate([bounds[:-1, None], cuts], 1)
        return units, places, index.characters(places)
    edges = index.characters(bounds)
    units = np.diff(edges)
    chosen = np.sort(draws % (units + 1)[:, None], axis=1)
    characters = edges[:-1, None] + np.concatenate([np.zeros((len(units), 1), np.int64), chosen], 1)
    return units, index.bytes(characters), characters


def _rearranged(texts: pa.Array, draws: np.ndarray, cut: np.ndarray, suffix_first: np.ndarray, unit: str) -> pa.StructArray:
    """Units, form, part lengths and new text of each of ``texts``; where ``cut`` is false, the text stays."""
    texts = pc.cast(texts, pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    bounds = offsets - offsets[0]
    cut = cut & ~pc.match_substring_regex(texts, MARKS).to_numpy(zero_copy_only=False) & (np.diff(bounds) > 0)
    units, places, characters = cut_points(data, bounds, draws, unit)

    whole, marks = data.tobytes(), [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    out = []
    for i, (a, b, c) in enumerate(places.tolist()):
        end = int(bounds[i + 1])
        if not cut[i]:
            out.append(whole[a:end])
            continue
        prefix, suffix = marks[0] + whole[a:b], marks[1] + whole[c:end]
        out.append(b"".join([*((suffix, prefix) if suffix_first[i] else (prefix, suffix)), marks[2], whole[b:c]]))
    lengths = np.diff(characters, axis=1)
    form = np.where(cut, np.where(suffix_first, "spm", "psm"), "plain")
    columns = {
        "n_units": pa.array(units.astype(np.int64)),
        "form": pa.array(form.astype(object), pa.string()),
        "prefix_chars": pa.array(lengths[:, 0], pa.int64(), mask=~cut),
        "middle_chars": pa.array(lengths[:, 1], pa.int64(), mask=~cut),
        "infill": pa.array(out, pa.binary()).cast(pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns).to_struct_array()


def _blocks(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of up to ``BLOCK`` bytes, or a single longer one."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total + size > BLOCK and i > start:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def draws_for(key: Column, seed: int = 42) -> Column:
    """Four whole numbers below 2**32 that depend on ``seed`` and ``key`` only, so a rerun cuts every text alike."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def infill(documents: DataFrame, draws: Column, rate: int = 50, suffix_first: int = 80, unit: str = "token") -> DataFrame:
    """Rearrange texts for training on filling in the middle.

    ``documents`` has text; null counts as empty. ``draws`` gives each row four whole
    numbers: two choose the cuts, the third whether to cut (``rate`` in 100), the fourth
    the order (``suffix_first`` in 100 have the suffix before the prefix). ``unit`` is token
    or character. Texts that are empty or hold a mark stay as they are.

    Returns all columns but text, except any named like the new ones: n_units, form (plain,
    psm or spm), prefix_chars and middle_chars (null if plain) and infill, the new text.
    Every row stays, repeated ones included.
    """
    new = ["n_units", "form", "prefix_chars", "middle_chars", "infill"]
    others = [c for c in documents.columns if c not in (*new, "text")]
    rows = documents.select(F.struct(F.lit(0).alias("_"), *others).alias("others"), F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _blocks(batch.column(1)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                drawn = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
                made = _rearranged(part.column(1), drawn[:, :2], drawn[:, 2] % 100 < rate, drawn[:, 3] % 100 < suffix_first, unit)
                yield pa.RecordBatch.from_arrays([part.column(0), made], names=["others", "made"])

    schema = f"others {rows.schema['others'].dataType.simpleString()}, made struct<n_units: long, form: string, prefix_chars: long, middle_chars: long, infill: string>"
    return rows.mapInArrow(run, schema).select(*(F.col("others")[c].alias(c) for c in others), "made.*")


def restored(infill: Column, form: Column) -> Column:
    """The text that ``infill`` was made from."""
    parts = F.split(infill, MARKS, -1)
    first, second = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    cut = F.concat(F.when(form == "psm", first).otherwise(second), F.get(parts, F.lit(3)), F.when(form == "psm", second).otherwise(first))
    return F.when(form == "plain", infill).otherwise(cut)
