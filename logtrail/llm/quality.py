"""Quality rules for documents, compiled from a table of thresholds into one projection.

Everything is a Spark expression over the text of one row: no user functions, no
shuffle, and time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was with "
    "auf das den der die ein eine für im in ist mit nicht sich und von zu "
    "au dans de des du elle en est et la le les ne pas pour que qui sur un une "
    "con de del el en es la las lo los no para por que se su un una y"
).split()


class Rule(NamedTuple):
    """Keep a document only if ``least <= numerator / denominator <= most``.

    A zero denominator counts as 1. The rule holds for documents of ``from_words``
    words or more; a ratio says little about shorter ones.
    """

    numerator: str
    denominator: str
    least: float
    most: float
    from_words: int = 0


#: The thresholds. Numerators and denominators are fields of ``measures``.
RULES = (
    Rule("word_chars", "n_words", 2.0, 14.0),
    Rule("n_symbols", "n_words", 0.0, 0.2),
    Rule("n_shouts", "n_words", 0.0, 0.3),
    Rule("n_stop_words", "n_words", 0.03, 1.0, from_words=30),
    Rule("n_twin_words", "n_words", 0.0, 0.3),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("n_bullet_lines", "n_lines", 0.0, 0.9),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice, each word counted once."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )

    def covered(ordered: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i - 1)["key"] == x["key"], F.lit(False)) | F.coalesce(
                F.get(ordered, i + 1)["key"] == x["key"], F.lit(False)
            )

        places = F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["at"]))
        return let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def any_repeat(keys: Column) -> Column:
        placed = F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(let(F.sort_array(placed), covered))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows, any_repeat))


def measures(text: Column) -> Column:
    """Struct of the counts that rules refer to, for one text (null counts as empty)."""

    def of(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

        def counts(words: Column) -> Column:
            return let(
                lines,
                lambda full: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count(t, F.lit("!")).cast("long").alias("n_shouts"),
                    F.size(F.filter(words, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"),
                    F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_twin_words"),
                    F.size(full).cast("long").alias("n_lines"),
                    (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
                    F.size(F.filter(full, lambda x: x.rlike(r"^\s*[-*•]"))).cast("long").alias("n_bullet_lines"),
                    _repeated_words(words).cast("long").alias("n_repeat_words"),
                ),
            )

        return let(F.array_remove(F.split(t, SPACES), ""), counts)

    return let(F.coalesce(text, F.lit("")), of)


def passes(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a struct of measures meets every rule."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = found[rule.numerator] / F.greatest(found[rule.denominator], F.lit(1))
        verdict = verdict & (ratio.between(rule.least, rule.most) | (found["n_words"] < rule.from_words))
    return verdict


def judgement(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of the measures, base_failed and kept for one text.

    A document fails the base rules with fewer than 10 words, or if over a fifth of
    its words lie in repeated passages of five words; it is kept if it doesn't and
    meets all of ``rules``. An empty or null text fails.
    """

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & passes(m, rules)).alias("kept"))

    return let(measures(text), judged)


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the ``judgement`` of its text to every row, as ``quality``.

    Every row stays, repeated ones included. A column that is already called quality
    is replaced; all others are untouched.
    """
    return documents.withColumn("quality", judgement(F.col("text"), rules))
