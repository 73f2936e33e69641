"""Shards of nearly equal size from groups that must stay whole, by best-fit decreasing.

Groups enter the fullest shard that still has room, largest first. At scale this runs
in two levels: tasks pack small groups into parcels, and the driver packs the parcels
and the few large groups into shards. A parcel is a fixed small share of a shard, so
the driver's part depends on the number of shards and tasks, not on the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.functions.numbering import number_within
from logtrail.session import checkpoint_root

#: Parcels in a shard. More make shards more even, and more work for the driver.
PARCELS = 200


class RoomTree:
    """Bins in a balanced search tree, ordered by the room they have left.

    An AA tree: inserting, taking out and finding the least room of at least some size
    each take a time that grows with the logarithm of the number of bins.
    """

    class _Node:
        __slots__ = ("key", "left", "level", "right")

        def __init__(self, key: tuple[int, int]):
            self.key, self.left, self.right, self.level = key, None, None, 1

    def __init__(self) -> None:
        self.root = None

    @staticmethod
    def _skew(n):
        if n and n.left and n.left.level == n.level:
            top = n.left
            n.left, top.right = top.right, n
            return top
        return n

    @staticmethod
    def _split(n):
        if n and n.right and n.right.right and n.right.right.level == n.level:
            top = n.right
            n.right, top.left = top.left, n
            top.level += 1
            return top
        return n

    def insert(self, room: int, bin_id: int) -> None:
        self.root = self._insert(self.root, (room, bin_id))

    def _insert(self, n, key):
        if n is None:
            return self._Node(key)
        if key < n.key:
            n.left = self._insert(n.left, key)
        else:
            n.right = self._insert(n.right, key)
        return self._split(self._skew(n))

    def take(self, size: int) -> tuple[int, int] | None:
        """Take out and return the (room, bin) with the least room of at least ``size``."""
        best, n = None, self.root
        while n:
            if n.key[0] >= size:
                best, n = n.key, n.left
            else:
                n = n.right
        if best is not None:
            self.root = self._remove(self.root, best)
        return best

    def _remove(self, n, key):
        if key < n.key:
            n.left = self._remove(n.left, key)
        elif key > n.key:
            n.right = self._remove(n.right, key)
        elif n.left is None:
            return n.right
        elif n.right is None:
            return n.left
        else:
            after = n.right
            while after.left:
                after = after.left
            n.key, n.right = after.key, self._remove(n.right, after.key)
        level = 1 + min(n.left.level if n.left else 0, n.right.level if n.right else 0)
        if level < n.level:
            n.level = level
            if n.right and n.right.level > level:
                n.right.level = level
        n = self._skew(n)
        n.right = self._skew(n.right)
        if n.right:
            n.right.right = self._skew(n.right.right)
        n = self._split(n)
        n.right = self._split(n.right)
        return n


class BestFit:
    """Places items, which should come largest first, in bins numbered from 0 on.

    Every bin holds ``capacity``; a larger item gets a bin of its own.
    """

    def __init__(self, capacity: int):
        self.capacity, self.bins, self._tree = capacity, 0, RoomTree()

    def place(self, size: int) -> int:
        room, chosen = self._tree.take(size) or (max(self.capacity, size), self.bins)
        self.bins += chosen == self.bins
        if room > size:
            self._tree.insert(room - size, chosen)
        return chosen


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    return list(map(BestFit(capacity).place, sizes))


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each of ``sizes`` (largest first), with the least capacity for which best fit needs no more than ``shards``.

    An item larger than an even share of what is left has a shard to itself, so that the
    others stay even.
    """
    alone, total = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > total:
        total -= sizes[alone]
        alone += 1
    rest, left = sizes[alone:], shards - alone
    low = max([-(-total // left), *rest[:1]])
    high = low + max([1, *rest[:1]])
    while max(best_fit(rest, high), default=0) >= left:
        high += high - low
    chosen = best_fit(rest, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(rest, middle)
        if max(tried, default=0) < left:
            high, chosen = middle, tried
        else:
            low = middle + 1
    return [*range(alone), *(alone + shard for shard in chosen)]


def shard_groups(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Deal groups of rows out to ``shards`` shards of nearly equal size, keeping each group in one.

    ``rows`` has a group key and a size for every row. Returns the key and its shard
    (from 0 on), one row per group; a null key is a group like any other. Only a group
    larger than an even share makes shards uneven.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    groups = rows.groupBy(F.col(group).alias("key")).agg(F.sum(size).alias("size")).checkpoint()
    total = groups.agg(F.sum("size")).first()[0] or 0
    capacity = max(1, total // (shards * PARCELS))

    def parcel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The groups of one task come largest first."""
        packer = BestFit(capacity)
        for batch in batches:
            bins = pa.array([packer.place(n) for n in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, bins], names=["key", "size", "bin"])

    kind = groups.schema["key"].dataType.simpleString()
    parcels = (
        groups.sortWithinPartitions(F.desc("size"), "key")
        .mapInArrow(parcel, f"key {kind}, size long, bin long")
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    # At most two parcels in a row are less than half full, so there are about 2 * shards * PARCELS and one for each task.
    sizes = parcels.groupBy("task", "bin").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "task", "bin").collect()
    dealt = [(r["task"], r["bin"], s) for r, s in zip(sizes, even_shards([r["size"] for r in sizes], shards), strict=True)]
    plan = spark.createDataFrame(dealt, "task int, bin long, shard int")
    return parcels.join(F.broadcast(plan), ["task", "bin"]).select("key", "shard")


def shard_rows(rows: DataFrame, group: Column, size: Column, shards: int, order: list[str], slices: int = 256) -> DataFrame:
    """Add shard and slot (gapless from 0 within the shard) to every row.

    Rows with equal ``group`` share a shard. ``rows`` should be cheap to read again, and
    ``order`` names the columns that put a shard's rows in order within ``slices`` slices.
    Columns of ``rows`` that are already called shard or slot are replaced.
    """
    keyed = rows.drop("shard", "slot").withColumn("_group", group).withColumn("_size", size).checkpoint()
    dealt = shard_groups(keyed, "_group", "_size", shards).withColumnRenamed("key", "_key").checkpoint()
    placed = keyed.join(dealt, keyed["_group"].eqNullSafe(dealt["_key"])).drop("_key", "_group", "_size")
    numbered = number_within(placed, "shard", F.pmod(F.xxhash64(*order), F.lit(slices)), order, "slot")
    return numbered.withColumn("slot", F.col("slot").cast("long") - 1)
