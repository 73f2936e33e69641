"""SimHash fingerprints of documents, and finding all that are a few bits apart.

Every pair of neighbouring words votes on each of 128 bits, for it or against it as the
pair's hash has the bit, with the pair's length as weight: long words are rare and say
more about a text than short ones. Similar texts agree on most votes and so on most bits.

Votes are counted for a whole text in one aggregation: a long holds the counts of two bits,
32 bits apart, so 64 sums count all of them without a loop over bits.

To find all fingerprints within a radius, each is cut into two more blocks than bits may
differ. Two that are near have at least two equal blocks, so they meet in one of the tables
that put one pair of blocks first.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
_LANES = 0x0000_0001_0000_0001
#: A pair of words weighs as many votes as it has characters, up to this many.
HEAVIEST = 24


def _terms(text: Column) -> Column:
    """Array of (hash, weight) of every pair of neighbouring words, the last word alone included."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")),
        lambda p: F.struct(
            F.xxhash64(p["a"], p["b"]).alias("hash"),
            F.least(F.length(p["a"]) + F.coalesce(F.length(p["b"]), F.lit(0)), F.lit(HEAVIEST)).cast("long").alias("weight"),
        ),
    )


def fingerprints(documents: DataFrame, keys: list[str]) -> DataFrame:
    """The fingerprint of every text.

    ``documents`` has text and the columns ``keys``, which tell its rows apart; of rows with
    equal keys and equal texts, one is returned. Returns keys and high and low, the halves of
    the fingerprint (long). A text without words, a null one included, has no votes and so
    only zeros. Texts of up to 80 million words are counted exactly.
    """
    terms = documents.select(*keys, F.explode_outer(_terms(F.coalesce("text", F.lit("")))).alias("term"))
    hashes = terms.select(
        *keys, F.col("term.weight").alias("weight"), F.col("term.hash").alias("h0"), F.xxhash64("term.hash").alias("h1")
    )
    votes = {
        f"v{half}_{bit}": F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(F.lit(_LANES)) * F.col("weight"))
        for half in (0, 1)
        for bit in range(32)
    }
    counted = hashes.groupBy(*keys).agg(F.sum("weight").alias("all"), *(v.alias(name) for name, v in votes.items()))

    def half(n: int) -> Column:
        bits = F.lit(0).cast("long")
        for bit in range(32):
            votes = F.col(f"v{n}_{bit}")
            for lane, count in ((0, votes.bitwiseAND(F.lit(0xFFFF_FFFF))), (32, F.shiftrightunsigned(votes, 32))):
                bits = bits.bitwiseOR(F.when(2 * count > F.col("all"), F.shiftleft(F.lit(1).cast("long"), bit + lane)).otherwise(0))
        return bits

    return counted.select(*keys, half(0).alias("high"), half(1).alias("low"))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """In how many bits two fingerprints differ, each given by its halves."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """The share of equal bits: 1 for equal fingerprints, about a half for texts that have nothing in common."""
    return 1 - distance(a, b) / BITS


def written(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _blocks(high: Column, low: Column, radius: int) -> list[Column]:
    """A fingerprint cut into ``radius`` + 2 blocks of nearly equal size, none across both halves."""
    blocks = []
    for half, n in ((high, (radius + 3) // 2), (low, (radius + 2) // 2)):
        edges = [64 * i // n for i in range(n + 1)]
        for a, b in zip(edges, edges[1:], strict=False):
            blocks.append(F.shiftrightunsigned(half, a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 64 else -1)))
    return blocks


def within_radius(wanted: DataFrame, filed: DataFrame, radius: int = 3) -> DataFrame:
    """All fingerprints of ``filed`` within ``radius`` bits of each one of ``wanted``.

    Both have high and low; rows with nulls there are left out. Equal fingerprints are
    looked up once. Returns each pair once: high and low as wanted, near_high and near_low
    as filed, copies (rows of ``filed`` with that fingerprint) and apart, the number of bits
    in which they differ.
    """
    pairs = list(combinations(range(radius + 2), 2))

    def in_tables() -> Column:
        """One entry for each table: its blocks as a mask, and their values."""
        blocks = _blocks(F.col("high"), F.col("low"), radius)
        return F.inline(F.array(*(F.struct(F.lit(1 << i | 1 << j).alias("table"), blocks[i].alias("x"), blocks[j].alias("y")) for i, j in pairs)))

    wanted = wanted.select("high", "low").dropna().distinct()
    filed = filed.select("high", "low").dropna().groupBy("high", "low").agg(F.count(F.lit(1)).alias("copies"))
    met = wanted.select("high", "low", in_tables()).join(
        filed.select(F.col("high").alias("near_high"), F.col("low").alias("near_low"), "copies", in_tables()), ["table", "x", "y"]
    )
    differ = _blocks(F.col("high").bitwiseXOR(F.col("near_high")), F.col("low").bitwiseXOR(F.col("near_low")), radius)
    equal = sum((F.when(block == 0, 1 << i).otherwise(0) for i, block in enumerate(differ)), F.lit(0))
    # Pairs with more than two equal blocks meet in several tables and count in that of the first two.
    later = equal.bitwiseAND(equal - 1)
    first = equal - later.bitwiseAND(later - 1)
    apart = distance((F.col("high"), F.col("low")), (F.col("near_high"), F.col("near_low")))
    return met.filter((apart <= radius) & (F.col("table") == first)).select(
        "high", "low", "near_high", "near_low", "copies", apart.cast("int").alias("apart")
    )
