"""The search for largest products against all products, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtrail.llm import nearest


def clustered(n_clusters: int, n: int, spread: float) -> np.ndarray:
    pick = np.random.default_rng(5)
    centres = pick.normal(0, 1000, (n_clusters, 12))
    return np.round(centres[pick.integers(0, n_clusters, n)] + pick.normal(0, spread, (n, 12))).astype(int)


def table(spark, vectors, every: int):
    rows = [(i, v if isinstance(v, list) else v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("is_query", F.col("vec_id") % every == 0)


def all_products(vectors: np.ndarray, every: int, k: int) -> list:
    want = []
    for q in range(0, len(vectors), every):
        scored = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return want


@pytest.mark.parametrize("spread", [5, 1000], ids=["clusters", "no clusters"])
def test_many_blocks_equal_all_products(spark, spread):
    vectors = clustered(12, 1500, spread)
    vectors[200:700] = vectors[200]  # a third of all rows are copies
    found = nearest.top_products(table(spark, vectors, 7), k=6, query_block=20, data_block=100)
    assert sorted(map(tuple, found.collect())) == all_products(vectors, 7, 6)


def test_cells_with_fewer_vectors_than_wanted_results(spark):
    vectors = clustered(40, 200, 1)
    found = nearest.top_products(table(spark, vectors, 3), k=30, query_block=10, data_block=8)
    assert sorted(map(tuple, found.collect())) == all_products(vectors, 3, 30)


def test_shorter_vectors_count_as_filled_up(spark):
    vectors = [v.tolist() for v in clustered(10, 300, 2)]
    vectors[5], vectors[6], vectors[7] = [], vectors[6][:4], vectors[7] + [3]
    filled = np.array([v + [0] * (13 - len(v)) for v in vectors])
    found = nearest.top_products(table(spark, vectors, 5), k=4, query_block=20, data_block=20)
    assert sorted(map(tuple, found.collect())) == all_products(filled, 5, 4)


def test_queries_are_sent_to_few_cells(spark):
    vectors = clustered(30, 3000, 2)
    rows = table(spark, vectors, 2).withColumn("row", F.col("vec_id"))
    centres = nearest._cell_centres(rows, 30)
    assert 20 <= len(centres) <= 60
    cells = nearest.into_cells(rows, centres)
    radii = np.full(len(centres), -1.0)
    for cell, radius in cells.groupBy("cell").agg(F.max("away")).collect():
        radii[cell] = radius
    # What a query's own cluster reaches, about 100 vectors, is out of reach for nearly all others.
    floor = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) * 0.99
    queries = rows.filter("is_query").select("row", "vec_id", "vector", floor.alias("floor"))
    assert nearest.cells_to_search(queries, centres, radii, first=False).count() < queries.count()
