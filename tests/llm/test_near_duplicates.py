"""Near-duplicate groups against all pairs compared in plain Python, on made-up texts."""

import random

from pyspark.sql import functions as F

from logtrail.llm import near_duplicates
from logtrail.llm.near_duplicates import near_duplicate_groups
from logtrail.llm.places import place
from logtrail.operators.graph import components
from logtrail.session import session_conf


def shingles(text: str) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def made_up_texts() -> list[str]:
    """Families of texts with a few words changed, from hardly to well over what still links them, and copies."""
    pick = random.Random(21)
    vocabulary = [f"w{i}" for i in range(5000)]
    texts = []
    for _ in range(40):
        base = pick.choices(vocabulary, k=pick.choice([6, 40, 120, 400]))
        for _ in range(10):
            words = base.copy()
            for at in pick.sample(range(len(words)), int(len(words) * pick.choice([0, 0.005, 0.01, 0.02, 0.03, 0.04, 0.06]))):
                words[at] = pick.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + texts[:20]


def test_groups_equal_those_of_all_pairs(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents"))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    near = 0
    for j in range(len(texts)):
        for i in range(j):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                near += 1
                a, b = sorted((top(i), top(j)))
                group[b] = a
    rows = near_duplicate_groups(spark.read.parquet(str(tmp_path / "documents"))).collect()
    assert near > 500 and {r.doc_id: r.component_id for r in rows} == {i: top(i) for i in range(len(texts))}
    chosen = [r.component_id for r in rows if r.chosen]
    assert len(chosen) == len(set(chosen)) == len(set(map(top, range(len(texts)))))


def test_groups_are_searched_again_only_for_further_links(spark, tmp_path, monkeypatch):
    searched = []
    monkeypatch.setattr(near_duplicates, "components", lambda edges: searched.append(edges) or components(edges))
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words, "more"]), "a text of its own with other words"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    rows = near_duplicate_groups(spark.read.parquet(str(tmp_path / "documents"))).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2}
    assert len(searched) == 1


def test_places_do_not_depend_on_how_files_are_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000).repartition(3).write.option("parquet.block.size", 4096).parquet(path)

    def places(**settings) -> dict:
        with session_conf(spark, {f"spark.sql.{k.replace('_', '.')}": v for k, v in settings.items()}):
            table = spark.read.parquet(path).withColumn("number", F.monotonically_increasing_id())
            return {(r.file, r.line): (r.id, r.number) for r in table.select(*place(), "id", "number").collect()}

    one, many = places(files_maxPartitionBytes="1g", leafNodeDefaultParallelism="1"), places(files_maxPartitionBytes="5000", leafNodeDefaultParallelism="16")
    assert len(one) == 20_000 and {k: v[0] for k, v in one.items()} == {k: v[0] for k, v in many.items()}
    assert one != many  # plain row numbers do depend on it
