"""SimHash fingerprints and the search within a radius, against brute force."""

import random

from pyspark.sql import functions as F

from logtrail.llm import fingerprints


def test_every_fingerprint_within_the_radius_is_found(spark):
    pick = random.Random(2)
    centres = [pick.getrandbits(128) for _ in range(6)]
    values = [c ^ sum(1 << b for b in pick.sample(range(128), pick.randrange(7))) for c in centres for _ in range(30)]
    values += centres + centres[:2] + [0, (1 << 128) - 1, 1 << 63, 1 << 127]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    rows = [(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values]
    filed = spark.createDataFrame([*rows, (None, 1)], "high long, low long")
    wanted = spark.createDataFrame([*rows[::3], rows[0], (1, None)], "high long, low long")
    for radius in (1, 3, 6):
        got = [tuple(r) for r in fingerprints.within_radius(wanted, filed, radius).collect()]
        want = {
            (*rows[i], *rows[j], values.count(values[j]), (values[i] ^ values[j]).bit_count())
            for i in range(0, len(rows), 3) for j in range(len(rows)) if (values[i] ^ values[j]).bit_count() <= radius
        }
        assert len(got) == len(set(got)) and set(got) == want, radius


def test_similar_texts_have_similar_fingerprints(spark):
    pick = random.Random(4)
    words = [f"word{i}" for i in range(3000)]
    base = pick.choices(words, k=600)
    texts = {
        0: " ".join(base), 1: " ".join(base), 2: "\n ".join(base).upper(), 3: " ".join([*base[:590], *words[:10]]),
        4: " ".join([*base[:300], *pick.choices(words, k=300)]), 5: " ".join(pick.choices(words, k=600)), 6: None, 7: " \t", 8: "one", 9: "word " * 300_000,
    }
    table = spark.createDataFrame(list(texts.items()), "key long, text string").repartition(3)
    found = fingerprints.fingerprints(table, ["key"])
    first = found.filter("key = 0").selectExpr("high as a", "low as b")
    near = fingerprints.likeness((F.col("high"), F.col("low")), (F.col("a"), F.col("b")))
    like = {r.key: r.near for r in found.join(first).select("key", near.alias("near")).collect()}
    assert len(like) == len(texts)
    assert like[1] == like[2] == 1 and 0.9 < like[3] < 1 and 0.58 < like[4] < 0.8 and like[5] < 0.62
    prints = {r.key: r.p for r in found.select("key", fingerprints.written(F.col("high"), F.col("low")).alias("p")).collect()}
    assert prints[6] == prints[7] == "0" * 32 != prints[8] and len(prints[8]) == 32


def test_bits_are_what_most_weight_votes_for(spark):
    """Pairs of words are hashed by Spark and counted here in plain Python."""
    text = "Some words vote, some words vote against them and longer-than-usual-words-count-for-more"
    words = [*text.lower().split(), None]
    pairs = [(a, b, min(len(a) + len(b or ""), fingerprints.HEAVIEST)) for a, b in zip(words, words[1:], strict=False)]
    hashed = spark.createDataFrame(pairs, "a string, b string, weight long").select(
        "weight", F.xxhash64("a", "b").alias("h0")).select("weight", "h0", F.xxhash64("h0").alias("h1")).collect()
    want = [0, 0]
    for half in (0, 1):
        for bit in range(64):
            vote = sum(r.weight * (1 if r[f"h{half}"] >> bit & 1 else -1) for r in hashed)
            want[half] |= (vote > 0) << bit
    got = fingerprints.fingerprints(spark.createDataFrame([(1, text)], "key long, text string"), ["key"]).first()
    assert [got.high & (1 << 64) - 1, got.low & (1 << 64) - 1] == want
