"""Pack documents into shards of like size and keep equal texts together.

A group of equal texts is never divided. Groups are taken from the largest down, and each enters the
shard in which it leaves the least room: best-fit-decreasing bin packing. The shards with room are kept in
a balanced tree by the room that they have left.

Only large groups are packed one by one. Groups below a small share of a shard are first put into
bundles by a hash of their text, and bundles are packed like groups. So at most ``2 * PIECES`` items
for each shard are packed in one place, whatever the number of documents, and each row finds its shard
in two small tables without being moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.session import work_root
from newslens.sources.tables import read_table

#: Groups of less than this fraction of a shard are packed in bundles of about that size.
PIECES = 1000
#: Documents that are numbered together in one task.
NUMBERED_TOGETHER = 100_000


class Rooms:
    """Open shards by room left: an AVL tree of (room, shard), each node a list [key, left, right, height]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, key: tuple[int, int]) -> None:
        self.root = _added(self.root, key)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that is still enough, or None."""
        best, node = None, self.root
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[1]
            else:
                node = node[2]
        if best:
            self.root = _removed(self.root, best)
        return best


def _height(node: list | None) -> int:
    return node[3] if node else 0


def _turned(node: list, up: int) -> list:
    """``node`` below its child on side ``up`` (1 left, 2 right), which takes its place."""
    child, down = node[up], 3 - up
    node[up], child[down] = child[down], node
    for n in (node, child):
        n[3] = 1 + max(_height(n[1]), _height(n[2]))
    return child


def _balanced(node: list) -> list:
    node[3] = 1 + max(_height(node[1]), _height(node[2]))
    for high, low in ((1, 2), (2, 1)):
        if _height(node[high]) > _height(node[low]) + 1:
            if _height(node[high][low]) > _height(node[high][high]):
                node[high] = _turned(node[high], low)
            return _turned(node, high)
    return node


def _added(node: list | None, key: tuple[int, int]) -> list:
    if not node:
        return [key, None, None, 1]
    side = 1 if key < node[0] else 2
    node[side] = _added(node[side], key)
    return _balanced(node)


def _removed(node: list, key: tuple[int, int]) -> list | None:
    if key == node[0]:
        if not (node[1] and node[2]):
            return node[1] or node[2]
        after = node[2]
        while after[1]:
            after = after[1]
        node[0] = after[0]
        node[2] = _removed(node[2], after[0])
    else:
        side = 1 if key < node[0] else 2
        node[side] = _removed(node[side], key)
    return _balanced(node)


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item, for items from the largest down. An item above the capacity has a shard of its own."""
    rooms, shards, opened = Rooms(), [], 0
    for size in sizes:
        room, shard = rooms.take_tightest(size) or (max(capacity, size), opened)
        opened = max(opened, shard + 1)
        shards.append(shard)
        rooms.add((room - size, shard))
    return shards


def even_fit(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item, for items from the largest down, with shards as even as whole items allow.

    Items that fill an even share alone get a shard each. For the rest, the smallest capacity is
    searched at which best fit needs no more than the shards left.
    """
    alone, left = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], shards - alone
    low = -(-left // bins)
    # With this much above the mean, any item still fits the emptiest shard.
    high = low + max(rest, default=0)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(rest, middle), default=0) < bins:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + shard for shard in best_fit(rest, max(low, 1)))]


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (the row's place in its shard, without gaps) for every row of ``docs``.

    Give either a number of ``shards``, which come out as even in bytes as groups of equal texts allow, or a
    ``capacity`` in bytes, which takes as few shards as best fit needs. A group above the capacity has a shard of its
    own. A row's size is its text in UTF-8 and one byte; null counts as an empty text. Equal rows are separate documents,
    other columns are ignored, and an empty table gives an empty one.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError("give either shards or capacity, at least 1")
    work_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    rows = rows.checkpoint()

    group = ["_text", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes")).checkpoint()
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    pieces = PIECES * (shards or max(1, -(-total // capacity)))
    large = F.col("bytes") * pieces >= total
    bundle = F.pmod("_text", F.lit(pieces))
    items = groups.groupBy(F.when(large, F.col("_text")).alias("_large"), F.when(large, F.col("text_crc32")).alias("_crc"), F.when(~large, bundle).alias("_bundle"))
    packed = items.agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "_large", "_crc", "_bundle").collect()
    sizes = [item.bytes for item in packed]
    places = best_fit(sizes, capacity) if capacity else even_fit(sizes, shards)
    placed = docs.sparkSession.createDataFrame(
        [(*item[:3], shard) for item, shard in zip(packed, places, strict=True)], "_large long, _crc long, _bundle long, shard int"
    )

    own = placed.where("_large is not null").select(F.col("_large").alias("_text"), F.col("_crc").alias("text_crc32"), F.col("shard").alias("_own"))
    shared = placed.where("_bundle is not null").select("_bundle", F.col("shard").alias("_shared"))
    # Both tables have at most 2 * PIECES rows for each shard.
    found = rows.withColumn("_bundle", bundle).join(F.broadcast(own), ["_text", "text_crc32"], "left").join(F.broadcast(shared), "_bundle", "left")
    found = found.select("doc_id", "size", "text_crc32", "_text", F.coalesce("_own", "_shared").alias("shard"))
    return _numbered(found)


def _numbered(found: DataFrame) -> DataFrame:
    """Number the rows of each shard. Each is numbered in parts, after the parts before it."""
    parts = -(-found.count() // NUMBERED_TOGETHER) or 1
    found = found.withColumn("_part", F.pmod(F.xxhash64("doc_id", "_text"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "_text"))
    numbered = found.withColumn("_nth", nth).join(starts, ["shard", "_part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_nth") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of nearly equal bytes.

    ``law`` says what the shards keep to: ``bytes``. Shards of that kind are packed anew when their number grows, so ``grown_shard`` is null.
    """
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
