"""Rules for urls, listed and mined, on made-up urls."""

import random
from itertools import combinations

from logtrail.llm import url_rules
from logtrail.llm.url_rules import UrlRule


def blocked(spark, urls, rules, labelled=None, **limits) -> set[str]:
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    if labelled is not None:
        labelled = spark.createDataFrame(labelled, "url string, blocked boolean")
    return {r.url for r in url_rules.judge_urls(pages, rules, labelled, **limits).collect() if r.verdict == "block"}


def test_two_parts_together_make_a_rule(spark):
    """Neither the top domain nor the folder says enough alone."""
    bad = [f"http://site{i}.net/es/{i}" for i in range(40)]
    good = [f"http://site{i}.net/en/{i}" for i in range(50)] + [f"http://site{i}.org/es/{i}" for i in range(50)]
    rules = [UrlRule("block", f"site{i}.net", "/es/") for i in range(40)]
    new = ["http://new.net/es/1", "http://new.net/en/1", "http://new.org/es/1"]
    assert blocked(spark, bad + good + new, rules, support=0.05) == {*bad, "http://new.net/es/1"}


def test_labels_of_the_caller_decide_what_is_mined(spark):
    labelled = [(f"http://cheap{i}-pills.net/shop/{i}", True) for i in range(20)] + [(f"http://plain{i}.net/shop/{i}", False) for i in range(60)]
    pages = ["http://more-pills.org/a/1", "http://plain.net/shop/2", "http://good-pills.org/b/"]
    got = blocked(spark, pages, [UrlRule("allow", "good-pills.org", "/")], [*labelled, (None, True), ("http://x.y/", None)], support=0.05)
    assert got == {"http://more-pills.org/a/1"}


def test_long_paths_do_not_slow_the_mining(spark):
    """All bad urls have the same 25 folders, and others have many of them; 2**25 combinations would be frequent."""
    pick = random.Random(6)
    words = [f"f{i}" for i in range(25)]
    bad = [(f"http://s{i}.net/{'/'.join(words)}/{i}", True) for i in range(60)]
    good = [(f"http://s{i}.net/{'/'.join(w for w in words if pick.random() < 0.7)}/x/{i}", False) for i in range(200)]
    assert blocked(spark, [u for u, _ in bad + good], [], bad + good, support=0.05) == {u for u, _ in bad}


def test_mined_rules_equal_brute_force(spark):
    """The rules fit the same urls as all frequent and confident combinations of parts do."""
    pick = random.Random(7)
    tokens = "abcdef"
    examples = []
    for row in range(600):
        parts = {t for t in tokens if pick.random() < 0.5}
        likely = {"a", "b"} <= parts or {"c", "d", "e"} <= parts
        examples.append((row, sorted(parts), pick.random() < (0.97 if likely else 0.1)))
    table = spark.createDataFrame(examples, "row long, parts array<string>, blocked boolean").checkpoint()
    rules = [set(r.parts) for r in url_rules.mine_rules(table, 0.03, 0.9).collect()]
    wanted = []
    for size in range(1, len(tokens) + 1):
        for combination in map(set, combinations(tokens, size)):
            labels = [b for _, parts, b in examples if combination <= set(parts)]
            if sum(labels) >= 18 and sum(labels) >= 0.9 * len(labels):
                wanted.append(combination)
    smallest = [w for w in wanted if not any(v < w for v in wanted)]
    assert {"a", "b"} in smallest and sorted(map(sorted, rules)) == sorted(map(sorted, smallest))


def test_odd_tables(spark):
    """No rules, no urls, and columns named like those that the rules work with."""
    pages = spark.createDataFrame([("http://A.b/c?d", 1, 2, "x"), (None, 3, 4, "y"), ("none", 5, 6, "z")], "url string, parts int, listed int, host string")
    got = url_rules.judge_urls(pages, [])
    assert got.columns == ["url", "parts", "listed", "host", "path", "rule", "verdict"]
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(1, 2, "a.b", "/c", None, "allow"), (3, 4, "", "", None, "allow"), (5, 6, "", "", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), [UrlRule("block", "b", "/")]).count() == 0
