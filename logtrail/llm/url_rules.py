"""Judging urls by a curated list, and by rules mined from labelled urls.

The longest rule of the list that fits a url decides. For all other urls, frequent
pattern mining looks for combinations of url parts that nearly always come with a
blocked url, and an inverted index finds the combinations that a url holds.

Urls share long runs of folder words, and frequent patterns double with each word that
comes with the others. So parts that are in the same blocked urls count as one item, which
a url holds if it has them all, and parts that blocked urls don't have more often than
others are left out.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.session import checkpoint_root

_BLOCKED = "blocked"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_LISTED = "struct<rule: string, verdict: string>"
#: How many standard deviations more often than by chance a part of a combination is in blocked urls.
CLEARLY = 2


class UrlRule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2)]
    return F.translate(part[0], _UPPER, _UPPER.lower()), part[1]


def listed_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast(_LISTED)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_parts(url: Column, host: Column, path: Column) -> Column:
    """Named parts of a url, in order: scheme, top domain, site, query, and every word of its host and of its folders."""
    parts = {
        "scheme": F.substring_index(url, "://", 1),
        "top": F.substring_index(host, ".", -1),
        "site": F.substring_index(host, ".", -2),
        "query": F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "=[^&]*", ""),
    }
    named = F.array(*(F.when(value != "", F.concat(F.lit(f"{key}="), value)) for key, value in parts.items()))

    def words(key: str, value: Column) -> Column:
        return F.transform(F.array_remove(F.split(value, r"[^\p{L}\p{N}]+"), ""), lambda w: F.concat(F.lit(f"{key}="), w))

    split = words("word", F.regexp_replace(host, r"\.[^.]*$", "")), words("folder", F.lower(F.regexp_replace(path, "[^/]*$", "")))
    return F.array_sort(F.array_distinct(F.concat(F.array_compact(named), *split)))


def _held(sets: DataFrame, index: DataFrame) -> DataFrame:
    """The ``sets`` (distinct arrays ``of``) with each entry of ``index`` (parts, and token, one of them) that they hold."""
    met = sets.select("of", F.explode("of").alias("token")).join(index, "token")
    return met.filter(F.size(F.array_except("parts", "of")) == 0).select("of", "parts")


def mine_rules(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """The smallest combinations of parts that mostly come with blocked urls.

    ``examples`` has row (unique), parts (array of distinct strings) and blocked (boolean), and reads
    the same each time. A combination needs a share ``support`` of all examples to hold it and be
    blocked, and a share ``confidence`` of those that hold it to be blocked. Returns parts, and
    token, the rarest of them. Parts that are a rule alone aren't combined with others.
    """
    total = examples.agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("bad")).first()
    least = max(1, math.ceil(support * total.n))
    base = total.bad / max(1, total.n)
    each = examples.select("row", "blocked", F.explode("parts").alias("token"))
    counted = each.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("bad"), F.bit_xor(F.when(F.col("blocked"), F.xxhash64("row"))).alias("urls")
    )
    frequent = counted.filter(F.col("bad") >= least).checkpoint()
    alone = F.col("bad") >= confidence * F.col("n")
    single = frequent.filter(alone).select("token", F.array("token").alias("parts"))
    clearly = F.col("bad") > base * F.col("n") + CLEARLY * F.sqrt(base * (1 - base) * F.col("n"))
    items = frequent.filter(~alone & clearly).groupBy("bad", "urls").agg(
        F.min("token").alias("item"), F.collect_list(F.struct("n", "token")).alias("members")
    ).select("item", F.array_sort("members").alias("members")).checkpoint()

    member = items.select("item", F.size("members").alias("size"), F.explode("members.token").alias("token"))
    held = each.join(member, "token").groupBy("row", "blocked", "item").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("size"))
    baskets = held.filter("n = size").groupBy("row", "blocked").agg(F.collect_list("item").alias("items")).select(
        F.when(F.col("blocked"), F.array_append("items", F.lit(_BLOCKED))).otherwise(F.col("items")).alias("items")
    ).checkpoint()
    n = baskets.count()
    if n == 0:
        return single
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=confidence).fit(baskets)
    mined = model.associationRules.filter(F.col("consequent") == F.array(F.lit(_BLOCKED))).select(F.array_sort("antecedent").alias("of"))
    mined = mined.checkpoint()
    within = _held(mined, mined.select(F.col("of").alias("parts"), F.col("of")[0].alias("token"))).filter("size(parts) < size(of)")
    smallest = mined.join(within.select("of"), "of", "left_anti")
    parts = smallest.select("of", F.explode("of").alias("item")).join(items, "item").groupBy("of").agg(
        F.array_sort(F.flatten(F.collect_list("members"))).alias("members")
    )
    return single.unionByName(parts.select(F.col("members.token")[0].alias("token"), F.col("members.token").alias("parts")))


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None, support: float = 0.0005, confidence: float = 0.9
) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row of ``pages`` (with url).

    ``rule`` is the rule of the list that decided, or null. For other urls, combinations of parts
    decide that are mined from ``labelled`` (url and blocked, null meaning false), or from the pages
    as the list judges them; see ``mine_rules``. A url without a host, a null one included, is
    allowed. Every row stays, repeated ones included; columns named like the new ones go.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))

    def parts_of(urls: DataFrame, *others: Column) -> DataFrame:
        found = urls.withColumns({"host": host, "path": path}).filter("host != ''")
        return found.select(F.monotonically_increasing_id().alias("row"), url_parts(F.col("url"), F.col("host"), F.col("path")).alias("parts"), *others)

    if labelled is None:
        blocked = F.coalesce(listed_rule(F.col("host"), F.col("path"), rules)["verdict"] == "block", F.lit(False))
        examples = parts_of(pages.select("url"), blocked.alias("blocked"))
    else:
        examples = parts_of(labelled.select("url", "blocked"), F.coalesce("blocked", F.lit(False)).alias("blocked"))
    index = mine_rules(examples.checkpoint(), support, confidence).checkpoint()

    new = ("host", "path", "rule", "verdict")
    page = F.struct(F.lit(0).alias("_"), *(c for c in pages.columns if c not in new)).alias("page")
    judged = pages.select(page, host.alias("host"), path.alias("path")).withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("parts", F.when(F.col("host") != "", url_parts(F.col("page.url"), F.col("host"), F.col("path"))))
    distinct = judged.filter("listed is null and parts is not null").select(F.col("parts").alias("of")).distinct()
    found = _held(distinct, index).select(F.col("of").alias("parts"), F.lit(True).alias("found")).distinct().checkpoint()
    return judged.join(found, "parts", "left").select(
        *(F.col("page")[c].alias(c) for c in pages.columns if c not in new),
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("found"), "block").otherwise("allow")).alias("verdict"),
    )
