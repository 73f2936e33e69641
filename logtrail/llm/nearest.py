"""Exact search for the vectors with the largest inner products, with cover trees.

The top nodes of one cover tree, built on a bounded sample, deal the vectors out to cells.
A query first searches the most promising cell. Its kth score there then rules out every
cell whose centre and radius allow no such product, so it is sent only to the others.

Where they meet, queries and data are each indexed by a cover tree, and both trees are
searched together: a pair of nodes is skipped if even the largest product that their
covering radii allow is below the worst kth score among the node's queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrail.session import checkpoint_root

LEAF = 64
#: The top nodes come from this many vectors, and there are at most twice ``CELLS`` of them. Neither changes results.
SAMPLE, CELLS = 8192, 1024
#: So many products are worked out at once.
_PRODUCTS = 1 << 22
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Node:
    """Points within ``radius`` of a centre, which is one of them."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray, centre: int, leaf: int = LEAF) -> Node:
    """Index ``members`` (row numbers of ``points``, ``centre`` among them).

    Children cover at most half of the node's radius, their centres lie further apart
    than that, and the first child keeps the node's centre. A node stays a leaf if it
    is small, holds copies of one point, or would fall apart into a few points each.
    """
    distance = np.linalg.norm(points[members] - points[centre], axis=1)
    node = Node(points[centre], float(distance.max()), members)
    if len(members) <= leaf or node.radius == 0:
        return node
    parts, left, at = [], members, centre
    while len(left):
        near = np.linalg.norm(points[left] - points[at], axis=1) <= node.radius / 2
        parts.append((left[near], at))
        left = left[~near]
        if len(parts) * 8 > (len(members) - len(left) if len(parts) >= 32 else len(members)):
            return node  # judged by the parts so far, since each one costs a pass over all points left
        at = left[0] if len(left) else at
    node.children = [cover_tree(points, part, c, leaf) for part, c in parts]
    return node


def top_nodes(tree: Node, wanted: int) -> list[Node]:
    """Nodes that together hold all points: about ``wanted``, at most twice as many.

    There are fewer if the points have no clusters to tell apart.
    """
    done, open_nodes = [], [tree]
    while open_nodes and len(done) + len(open_nodes) < wanted:
        largest = max(range(len(open_nodes)), key=lambda i: len(open_nodes[i].members))
        node = open_nodes.pop(largest)
        if node.children and len(done) + len(open_nodes) + len(node.children) <= 2 * wanted:
            open_nodes += node.children
        else:
            done.append(node)
    return done + open_nodes


def largest_possible(q: np.ndarray, q_radius: float, d: np.ndarray, d_radius: np.ndarray | float) -> np.ndarray:
    """No product of a point within ``q_radius`` of ``q`` and one within ``d_radius`` of ``d`` is larger.

    Both may be one centre or a row for each of several. Allows for rounding.
    """
    of_q, of_d = np.linalg.norm(q, axis=-1), np.linalg.norm(d, axis=-1)
    if q.ndim == 2:
        of_q = of_q[:, None]
    most = q @ d.T + of_q * d_radius + of_d * q_radius + q_radius * d_radius
    return most + 1e-9 * (of_q + q_radius) * (of_d + d_radius) + 1


class _Best:
    """The k best (score, id) of every query so far, best first and smaller ids first among equals.

    Scores below a query's ``floor`` are of no use to it.
    """

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.worst = k, floor.copy()
        self.scores = np.full((len(floor), k), -np.inf)
        self.ids = np.full((len(floor), k), _NO_ID)

    def offer(self, queries: np.ndarray, products: np.ndarray, ids: np.ndarray) -> None:
        """Take what is good enough from ``products``, one row for each of ``queries``."""
        for i in np.flatnonzero(products.max(1) >= self.worst[queries]):
            query, scores = queries[i], products[i]
            at = np.flatnonzero(scores >= self.worst[query])
            at = at[scores[at] > -np.inf]
            if not len(at):
                continue
            if len(at) > self.k:
                at = at[scores[at] >= np.partition(scores[at], -self.k)[-self.k]]
            s, n = np.concatenate([self.scores[query], scores[at]]), np.concatenate([self.ids[query], ids[at]])
            order = np.lexsort((n, -s))[: self.k]
            self.scores[query], self.ids[query] = s[order], n[order]
            self.worst[query] = max(self.worst[query], s[order[-1]])


def search(
    queries: np.ndarray, data: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray
) -> _Best:
    """The ``k`` largest inner products of every query with the data, but for its own row and scores below its ``floor``.

    All components are whole numbers. ``own`` and ``rows`` are the row numbers of
    queries and data; ``ids`` settles ties.
    """
    best = _Best(floor, k)
    q_tree = cover_tree(queries, np.arange(len(queries)), 0)
    d_tree = cover_tree(data, np.arange(len(data)), 0)

    def limit(q: Node, d: Node) -> float:
        return float(largest_possible(q.centre, q.radius, d.centre, d.radius))

    waiting = [(limit(q_tree, d_tree), q_tree, d_tree)]
    while waiting:
        most, q, d = waiting.pop()
        if most < best.worst[q.members].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            waiting += [(limit(c, d), c, d) for c in q.children]
        elif d.children:
            waiting += sorted(((limit(q, c), q, c) for c in d.children), key=lambda x: x[0])  # the most promising is next
        else:
            for part in np.array_split(q.members, -(-len(q.members) * len(d.members) // _PRODUCTS)):
                products = queries[part] @ data[d.members].T
                _, mine, its = np.intersect1d(own[part], rows[d.members], assume_unique=True, return_indices=True)
                products[mine, its] = -np.inf
                best.offer(part, products, ids[d.members])
    return best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of floats, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(vectors: pa.Array) -> int:
    return int(vectors.value_lengths().to_numpy(zero_copy_only=False).max()) if len(vectors) else 0


def _cell_centres(data: DataFrame, wanted: int) -> np.ndarray:
    """Centres of the top nodes of a cover tree over a sample of ``data``, one row each."""
    sample = data.select("vector", F.xxhash64("row").alias("draw")).orderBy("draw").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    points = _matrix(sample, _width(sample))
    return np.stack([node.centre for node in top_nodes(cover_tree(points, np.arange(len(points)), 0, leaf=8), wanted)])


def _side_by_side(vectors: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and centres as rows of one width."""
    width = max(_width(vectors), centres.shape[1])
    return _matrix(vectors, width), np.pad(centres, ((0, 0), (0, width - centres.shape[1])))


def into_cells(data: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's cell, that of the nearest centre, and how far ``away`` from it the vector is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, middles = _side_by_side(batch["vector"], centres)
            cell = ((middles**2).sum(1) - 2 * points @ middles.T).argmin(1)
            away = np.linalg.norm(points - middles[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return data.select("row", "vec_id", "vector").mapInArrow(run, "row long, vec_id long, vector array<long>, cell int, away double")


def cells_to_search(queries: DataFrame, centres: np.ndarray, radii: np.ndarray, first: bool) -> DataFrame:
    """One row for each query and cell that it has to search.

    ``queries`` has row, vec_id, vector and floor, the score that a result must reach. With
    ``first``, that is the most promising cell alone, and without it, all others that may hold
    such a result. A negative radius marks a cell without vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                points, middles = _side_by_side(batch["vector"], centres)
                home = np.where(radii >= 0, points @ middles.T, -np.inf).argmax(1)
                if first:
                    query, cell = np.arange(len(home)), home
                else:
                    may = (largest_possible(points, 0.0, middles, radii) >= batch["floor"].to_numpy()[:, None]) & (radii >= 0)
                    may[np.arange(len(home)), home] = False
                    query, cell = np.nonzero(may)
                for part in range(0, len(query), 4096):
                    sent = batch.take(pa.array(query[part : part + 4096]))
                    yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell[part : part + 4096].astype(np.int32))], names=[*sent.schema.names, "cell"])

    return queries.mapInArrow(run, "row long, vec_id long, vector array<long>, floor double, cell int")


def _answers(asked: DataFrame, data: DataFrame, k: int, query_block: int, data_block: int) -> DataFrame:
    """Search the cells: up to ``k`` results (row, query_id, vec_id, score) for each query and block of data.

    A cell with many queries or vectors is dealt out in blocks, and each block of queries meets each block of data.
    """

    def blocks(size: int) -> Column:
        return F.ceil(F.count(F.lit(1)) / size).cast("int")

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64("row"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    # One row for each cell, and there are at most 2 * CELLS.
    parts = F.broadcast(
        asked.groupBy("cell").agg(blocks(query_block).alias("n_q")).join(data.groupBy("cell").agg(blocks(data_block).alias("n_d")), "cell")
    )
    columns = ["row", "vec_id", "vector", "cell"]
    work = asked.join(parts, "cell").select(*columns, "floor", dealt("n_q").alias("q"), every("n_d").alias("d"))
    work = work.unionByName(
        data.join(parts, "cell").select(*columns, F.lit(None).cast("double").alias("floor"), every("n_q").alias("q"), dealt("n_d").alias("d"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches).combine_chunks()
        asks, row = block["floor"].is_valid().to_numpy(), block["row"].to_numpy()
        if asks.any() and not asks.all():
            vectors = pa.concat_arrays(block["vector"].chunks)
            points = _matrix(vectors, _width(vectors))
            ids = block["vec_id"].fill_null(_NO_ID).to_numpy()
            best = search(points[asks], points[~asks], row[asks], row[~asks], ids[~asks], k, block["floor"].to_numpy()[asks])
            found = best.scores > -np.inf
            of = np.nonzero(found)[0]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row[asks][of]),
                    pa.array(ids[asks][of], mask=ids[asks][of] == _NO_ID),
                    pa.array(best.ids[found], mask=best.ids[found] == _NO_ID),
                    pa.array(best.scores[found].astype(np.int64)),
                ],
                names=["row", "query_id", "vec_id", "score"],
            )

    return work.groupBy("cell", "q", "d").applyInArrow(run, "row long, query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, k: int = 10, query_block: int = 8192, data_block: int = 16384) -> DataFrame:
    """For every query, the ``k`` vectors with the largest inner products.

    ``vectors`` has vec_id, vector (whole numbers, as array of long) and is_query. Every
    row but the query's own is a candidate, copies of it included. Products have to stay
    below 2**53. Vectors of different lengths are compared as if filled up with zeros.
    Returns query_id, rank (from 1), vec_id and score, with ties in order of vec_id
    (null last); a query has fewer than ``k`` rows only if there are fewer candidates.

    If vectors are clustered, a query goes to the few cells near it, and vectors are copied
    only as often as their own cell has blocks of queries. Without clusters there is one
    cell, and every block of queries meets every block of data.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), "vector", "is_query").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Equal vectors have equal scores, so only those with the smallest ids can be results: k, and one in place of the query's own.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy(F.asc_nulls_last("vec_id"), "row")
    data = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("row", "vec_id", "vector").checkpoint()
    queries = rows.filter("is_query").select("row", "vec_id", "vector")

    wanted = min(CELLS, -(-data.count() // data_block))
    centres = _cell_centres(data, wanted) if wanted > 1 else np.zeros((1, 0))
    data = into_cells(data, centres).checkpoint()
    radii = np.full(len(centres), -1.0)
    for cell, radius in data.groupBy("cell").agg(F.max("away")).collect():  # one row for each cell
        radii[cell] = radius
    asked = cells_to_search(queries.withColumn("floor", F.lit(float("-inf"))), centres, radii, first=True).checkpoint()
    found = _ranked(_answers(asked, data, k, query_block, data_block), k)
    if len(centres) == 1:
        return found.select("query_id", "rank", "vec_id", "score")
    found = found.checkpoint()
    reached = found.filter(F.col("rank") == k).select("row", F.col("score").cast("double").alias("floor"))
    left = queries.join(reached, "row", "left").select("row", "vec_id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    asked = cells_to_search(left, centres, radii, first=False).checkpoint()
    found = found.drop("rank").unionByName(_answers(asked, data, k, query_block, data_block))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector, each component x of embedding as floor(scale * x).

    Vectors that are null, or that hold a null or non-finite component, are left out.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.filter(x.isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector")
    )
