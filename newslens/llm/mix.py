"""Put documents of several sources in an order that keeps to target weights throughout.

Each source's documents are cut into blocks. By Pfair scheduling, the i-th block of a source
with weight w may stand at position i/w or later (rounded down) and must stand before position
(i+1)/w (rounded up). Serving the earliest deadline among the blocks that may stand keeps every
source within one block of its weight at every point of the mixture.

Releases and deadlines are computed from the exact weights in whole numbers, so nothing drifts
however long the mixture and however many its sources. Only blocks are scheduled, not documents;
every document then looks up the places of its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.sources.tables import read_table

#: Documents in a block.
BLOCK = 100
#: Weights are the sources' sizes to this power: below 1, small sources get more than their share.
SMOOTHING = 0.7
#: Documents that are numbered together in one task.
NUMBERED_TOGETHER = 10_000


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of the weights, each taken as the decimal that it is written as."""
    exact = {k: Fraction(str(w)) for k, w in weights.items()}
    unit = lcm(*[w.denominator for w in exact.values()])
    return {k: int(w * unit) for k, w in exact.items()}


def pfair_order(weights: dict[str, int], length: int) -> Iterator[str]:
    """The source at each of the first ``length`` positions: earliest deadline first among released blocks."""
    total = sum(weights.values())
    waiting = [(0, k, 0) for k in sorted(weights)]
    released: list[tuple[int, str, int]] = []
    for position in range(length):
        while waiting and waiting[0][0] <= position:
            _, k, i = heappop(waiting)
            heappush(released, (-(-(i + 1) * total // weights[k]), k, i))
        _, k, i = heappop(released)
        yield k
        heappush(waiting, ((i + 1) * total // weights[k], k, i + 1))


def block_places(weights: dict[str, int], blocks: dict[str, int]) -> pa.Table:
    """Source, block and slot of every place in the mixture, which ends when each source has used all its blocks."""
    total = sum(weights.values())
    length = max((-(-blocks[k] * total // weights[k]) for k in weights), default=0)
    names = sorted(weights)
    number = {k: i for i, k in enumerate(names)}
    source = np.fromiter((number[k] for k in pfair_order(weights, length)), np.int32, length)
    slot = np.argsort(source, kind="stable")
    uses = np.bincount(source, minlength=len(names))
    nth = np.arange(length) - np.repeat(np.cumsum(uses) - uses, uses)
    held = np.repeat(np.array([blocks[k] for k in names], np.int64), uses)
    return pa.table({"_source": pa.array(names, pa.string()).take(pa.array(source[slot])), "_block": pa.array(nth % held), "_slot": pa.array(slot)})


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block: int = BLOCK) -> DataFrame:
    """All columns of ``docs`` with ``position`` in the mixture and ``epoch``.

    ``weights`` gives each source's share of the mixture in any unit; sources it doesn't name, or all
    without it, weigh their number of documents to the power ``SMOOTHING``. The mixture ends when every
    document has been used once. Until then a source that ran out begins again, which ``epoch`` counts from 0.
    Positions leave gaps after a source's last, shorter block. A null source is a source of its own, equal rows
    are separate documents, and an empty table gives an empty mixture. Columns ``position`` and ``epoch`` that
    were there before are replaced. One row for each source comes to the driver, which schedules the blocks.
    """
    docs = docs.drop("position", "epoch")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    count = {r._source: r["count"] for r in docs.groupBy(source.alias("_source")).count().collect()}
    given = {"" if k is None else f"={k}": w for k, w in (weights or {}).items()}
    weight = {k: given.get(k, n**SMOOTHING) for k, n in count.items()}
    left_out = sorted(k for k, w in weight.items() if not w > 0)
    if left_out:
        raise ValueError(f"weights must be above 0: {left_out}")
    places = docs.sparkSession.createDataFrame(block_places(whole_weights(weight), {k: -(-n // block) for k, n in count.items()}))

    # Numbering a source's documents in one task would not scale, so each is numbered in parts, after the parts before it.
    parts = max(1, -(-sum(count.values()) // NUMBERED_TOGETHER))
    row = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"])
    keys = {"_source": source, "_row": row}
    part = F.pmod("_row", F.lit(parts))
    sizes = docs.select(*[v.alias(k) for k, v in keys.items()]).groupBy("_source", part.alias("_part")).count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Places join the few rows of parts, so that texts cross no further exchange. A block's slots in order are its epochs.
    slots = places.groupBy("_source", "_block").agg(F.array_sort(F.collect_list("_slot")).alias("_slots"))
    starts = (
        sizes.select("_source", "_part", "count", before.alias("_before"))
        .withColumn("_block", F.explode(F.expr(f"sequence(_before div {block}, (_before + count - 1) div {block})")))
        .join(slots, ["_source", "_block"]).groupBy("_source", "_part", "_before")
        .agg(F.map_from_entries(F.collect_list(F.struct("_block", "_slots"))).alias("_places"))
    )
    numbered = docs.withColumns(keys).withColumn("_part", part)
    numbered = numbered.withColumn("_number", F.row_number().over(Window.partitionBy("_source", "_part").orderBy("_row")) - 1)

    number = F.col("_before") + F.col("_number")
    mixed = numbered.join(starts, ["_source", "_part"]).select(
        *docs.columns, (number % block).alias("_inside"), F.posexplode(F.col("_places")[F.floor(number / block)]).alias("_epoch", "_slot")
    )
    return mixed.select(*docs.columns, (F.col("_slot") * block + F.col("_inside")).alias("position"), F.col("_epoch").cast("long").alias("epoch"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training order, small sources weighted up."""
    return mix_sources(read_table(spark, data_dir, "documents"))
