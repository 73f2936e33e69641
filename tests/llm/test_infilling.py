"""Fill-in-middle texts against plain Python, on made-up odd texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from logtrail.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    pieces = ["a", "word", " ", "  ", "\n", "\t\x0b", "é", "😀", "漢字", "\x1c", "\x85", " ", "<P", "P>", ".", "\x00"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(1, 30))) for _ in range(400)]
    marked = ["a <P> b", "<S>", "x<M>"]
    return [*texts, *marked, None, "", " ", "é", "two  words \n", "long é text " * 20_000, "two  words \n"]


def expected(key: int, text: str | None, unit: str) -> tuple:
    """Units, form, part lengths and new text, straight from the rules."""
    text = text or ""
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = TOKEN.findall(text) if unit == "token" else list(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["token", "character"])
def test_texts_are_cut_by_the_rules_and_can_be_restored(spark, unit):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    made = infilling.infill(rows, infilling.draws_for(F.col("key")), unit=unit)
    made = made.withColumn("restored", infilling.restored(F.col("infill"), F.col("form")))
    got = {r.key: tuple(r)[1:] for r in made.collect()}
    assert len(got) == len(texts)
    for key, text in enumerate(texts):
        assert got[key] == (*expected(key, text, unit), text or ""), text
    assert {g[1] for g in got.values()} == {"plain", "psm", "spm"}


def test_other_columns_and_repeated_rows_stay(spark):
    rows = spark.createDataFrame([(None, "a b", 1, "x")] * 2, "key long, text string, form int, others string")
    made = infilling.infill(rows, infilling.draws_for(F.col("key")), rate=100)
    assert made.columns == ["key", "others", "n_units", "form", "prefix_chars", "middle_chars", "infill"]
    assert [(r.key, r.others, r.n_units) for r in made.collect()] == [(None, "x", 2)] * 2
    assert infilling.infill(rows.limit(0), infilling.draws_for(F.col("key"))).count() == 0
