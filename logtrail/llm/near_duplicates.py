"""Near-duplicate documents by minhash signatures and a multi-index Hamming join.

A document's signature has one 8-bit symbol for each of 72 hash functions, in 12
chunks of 6. Two signatures that differ in at most 23 symbols have, by the pigeonhole
principle, a chunk with at most one difference, so they meet in a bucket when every
chunk is filed once for each symbol left out. Pairs further apart mostly meet as well:
at a similarity of 0.75, all but one in 10,000 do. Every link is then confirmed on the
full shingle sets.

Buckets never emit all of their pairs. Members are first compared with the most central
of them, the one that meets most others in all of its buckets; among copies with small
changes that is the original. This joins most buckets into one group, and only members
that are still in different groups are compared with each other, once for each pair.
The comparison itself leaves out nearly all that aren't similar enough: the parities of
a set's members, counted in 1,024 cells, differ between two sets in no more cells than
they have members apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.llm.places import PLACE, place
from logtrail.operators.graph import components
from logtrail.session import checkpoint_root

WORDS, SHARE, CELLS = 5, 75, 1024
CHUNKS, SYMBOLS = 12, 6
#: Signatures further apart than this are taken for different without a look at the sets. At a
#: similarity of 0.75, one pair in three million is.
FAR = CHUNKS * SYMBOLS // 2

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * 2 + 1
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_INSIDE = np.ones(256, bool)
_INSIDE[[32, *range(9, 14)]] = False
_POWER = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_FACTORS = _random.integers(0, 1 << 31, CHUNKS * SYMBOLS, np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, worked out in blocks that end between words."""
    whole, starts, hashes, at = np.frombuffer(data, np.uint8), [], [], 0
    while at < len(data):
        cut = _SPACE.search(data, at + _BLOCK)
        end = cut.start() if cut else len(data)
        block = whole[at:end]
        inside = _INSIDE[block]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, length = edges[::2], edges[1::2] - edges[::2]
        if len(first):
            before = np.cumsum(length) - length
            place = np.arange(int(length.sum())) - np.repeat(before, length)
            value = _BYTE[block[inside]] * _POWER[place & 0xFFFF]
            hashes.append(_mixed(np.add.reduceat(value, before) + length.astype(np.uint64)))
            starts.append(first + at)
        at = end
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    Shingles are runs of five words; a text with fewer has its whole sequence as one,
    and one without words has none.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    bounds = np.cumsum([0] + [len(d) + 1 for d in data])
    starts, words = _word_hashes(b" ".join(data))
    of = np.searchsorted(starts, bounds)
    factor, rolled = np.uint64(0xD6E8FEB86659FD93), words[: max(0, len(words) - WORDS + 1)].copy()
    for k in range(1, WORDS):
        rolled = rolled * factor + words[k : k + len(rolled)]
    rolled = _mixed(rolled)
    sets = []
    for a, b in zip(of[:-1], of[1:], strict=True):
        if b - a >= WORDS:
            found = np.sort(rolled[a : b - WORDS + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                short = short * factor + word
            sets.append(_mixed(short))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``CHUNKS`` integers for each non-empty set, 48 bits each."""
    starts = np.cumsum([0] + [len(s) for s in sets])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(values * f, starts) for f in _FACTORS], 1)
    symbols = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.int64).reshape(len(sets), CHUNKS, SYMBOLS)
    return (symbols << (8 * np.arange(SYMBOLS))).sum(2)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``CELLS`` bits for each set, as 64-bit integers: whether a cell holds an odd number of members."""
    cell = np.concatenate([(s & np.uint64(CELLS - 1)).astype(np.int64) + i * CELLS for i, s in enumerate(sets)])
    odd = np.bincount(cell, minlength=len(sets) * CELLS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), CELLS // 64)


def _batches(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def _fingerprint(found: np.ndarray) -> bytes:
    """16 bytes that are equal for equal sets."""
    return np.array([found.sum(), _mixed(found + np.uint64(1)).sum()], np.uint64).tobytes()


_CHUNK_NAMES = [f"c{i}" for i in range(CHUNKS)]
_PARITY_NAMES = [f"p{i}" for i in range(CELLS // 64)]
_NAMES = [*_CHUNK_NAMES, *_PARITY_NAMES]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in _batches(whole):
            sets = shingle_sets(batch.column(3).to_pylist())
            sketch = np.zeros((len(sets), len(_NAMES)), np.int64)
            if full := [i for i, s in enumerate(sets) if len(s)]:
                some = [sets[i] for i in full]
                sketch[full] = np.concatenate([signatures(some), parities(some)], 1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                    *map(pa.array, sketch.T.copy()),
                ],
                names=[*PLACE, "doc_id", "n_shingles", "class", *_NAMES],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in _batches(whole):
            sets = shingle_sets(batch.column(1).to_pylist())
            offsets = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], names=["node", "shingles"])


def _keys() -> Column:
    """A bucket key for every chunk and symbol left out: the other five symbols, marked with both."""
    keys = []
    for i, name in enumerate(_CHUNK_NAMES):
        for j in range(SYMBOLS):
            mask = ((1 << 48) - 1) & ~(0xFF << 8 * j)
            keys.append(F.col(name).bitwiseAND(F.lit(mask)).bitwiseOR(F.lit((i * SYMBOLS + j) << 48)))
    return F.array(*keys)


def _differences(a: str, b: str) -> list[Column]:
    """Symbols in which two signatures differ, by chunk."""
    low, high = int("7f" * SYMBOLS, 16), int("80" * SYMBOLS, 16)
    each = [F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")) for name in _CHUNK_NAMES]
    return [F.bit_count((x.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(x).bitwiseAND(F.lit(high))) for x in each]


def _may_link(a: str, b: str) -> Column:
    """False for pairs whose parities show that they aren't similar enough, or whose signatures are far apart."""
    apart = [F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in _PARITY_NAMES]
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return ((100 + SHARE) * sum(apart, F.lit(0)) <= (100 - SHARE) * sizes) & (sum(_differences(a, b), F.lit(0)) <= FAR)


def _first_meeting(key: Column, a: str, b: str) -> Column:
    """Whether ``key`` is the first of the keys under which two signatures meet."""
    apart, chunk, left_out = _differences(a, b), F.shiftright(key, 48) / SYMBOLS, F.shiftright(key, 48) % SYMBOLS
    first = F.lit(False)
    for i in reversed(range(CHUNKS)):
        # Equal chunks meet under all of their keys, chunks with one difference under one.
        first = F.when(apart[i] == 0, (F.floor(chunk) == i) & (left_out == 0)).when(apart[i] == 1, F.floor(chunk) == i).otherwise(first)
    return first


def _confirmed(pairs: DataFrame, texts: DataFrame, places: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full shingle sets are similar enough; ``places`` says which text a node stands for."""
    pairs = pairs.checkpoint()
    if pairs.isEmpty():
        return pairs
    needed = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    texts = texts.join(places.join(needed, "node"), [*PLACE]).select("node", "text")
    sets = texts.mapInArrow(_full_sets, "node long, shingles array<long>").checkpoint()
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(right, "b").join(left, "a").filter(100 * shared >= SHARE * union).select("a", "b").checkpoint()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets share at least 75 % of their union, directly or through others.

    ``documents`` is read from Parquet files and has doc_id (long) and text. Returns for every
    row file and line (its ``place``), doc_id, n_shingles, component_id (the least doc_id of its
    group), kept (whether that is its own) and chosen, which is true for exactly one row of each
    group. Texts without words are in no group. Copies are one class from the start, however
    many there are; rows with a null doc_id can link others but never name a group.

    A link can be lost if the signatures of its pair happen to differ too much. At a similarity of
    exactly 0.75 that was the case for 3 of 13,500 made-up pairs, and for none at higher ones.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(*place(), F.col("doc_id").cast("long"), "text")
    schema = "file long, line long, doc_id long, n_shingles long, class binary, " + ", ".join(f"{c} long" for c in _NAMES)
    signed = rows.mapInArrow(_sign, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min("row").alias("node"),
        *(F.min_by(c, "row").alias(c) for c in PLACE),
        F.min("doc_id").alias("least"),
        *(F.min(c).alias(c) for c in ["n_shingles", *_NAMES]),
    ).checkpoint()
    places = classes.select("node", *PLACE)

    filed = classes.select("node", F.explode(_keys()).alias("key"))
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
    members = filed.join(shared, "key").checkpoint()
    central = members.groupBy("node").agg(F.sum("n").alias("met")).checkpoint()
    centres = members.join(central, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("most"))
    members = members.join(centres.select("key", F.col("most.node").alias("centre")).checkpoint(), "key").drop("n").checkpoint()
    signature = classes.select("node", "n_shingles", *_NAMES)

    def near(pairs: DataFrame) -> DataFrame:
        a, b = signature.alias("a"), signature.alias("b")
        joined = pairs.alias("pair").join(a, F.col("pair.a") == F.col("a.node"))
        return joined.join(b, (F.col("pair.b") == F.col("b.node")) & _may_link("a", "b")).select("pair.a", "pair.b")

    stars = members.filter("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(near(stars), rows, places)
    found = components(links)
    grouped = members.join(found, "node", "left").select(
        "key", "centre", "node", F.coalesce("component", "node").alias("component")
    ).checkpoint()
    mixed = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    apart = grouped.filter("node != centre").join(mixed.select("key").checkpoint(), "key").join(signature, "node").checkpoint()
    a, b = apart.alias("a"), apart.alias("b")
    rest = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component"))
        & _may_link("a", "b")
        & _first_meeting(F.col("a.key"), "a", "b"),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    more = _confirmed(rest, rows, places)
    if not more.isEmpty():
        found = components(links.unionByName(more))

    named = found.join(classes.select("node", "least"), "node").checkpoint()
    names = named.groupBy("component").agg(F.min("least").alias("name")).checkpoint()
    named = named.join(names, "component").select("node", "component", "name")
    groups = classes.select("class", "node", "least").join(named, "node", "left").select(
        "class", F.coalesce("name", "least").alias("component_id"), F.coalesce("component", "node").alias("first")
    ).checkpoint()
    return signed.join(groups, "class", "left").select(
        *PLACE,
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
        F.coalesce(F.col("row") == F.col("first"), F.lit(True)).alias("chosen"),
    )
