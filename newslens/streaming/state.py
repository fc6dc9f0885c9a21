"""What a running stream keeps in its state store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "operator int, name string, store string, partition int, keys bigint"


def state_size(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Keys held by each stateful operator of a stream, per state store and partition, as of its last micro-batch.

    Reads the stream's checkpoint, so the stream may run or not. A stream without state gives no rows.
    """
    parts = []
    for store in spark.read.format("state-metadata").load(checkpoint).collect():
        keys = spark.read.format("statestore").options(operatorId=store.operatorId, storeName=store.stateStoreName).load(checkpoint)
        held = keys.groupBy(F.col("partition_id").alias("partition")).agg(F.count(F.lit(1)).alias("keys"))
        every = spark.range(store.numPartitions).select(
            F.lit(store.operatorId).alias("operator"), F.lit(store.operatorName).alias("name"), F.lit(store.stateStoreName).alias("store"),
            F.col("id").cast("int").alias("partition"),
        )
        parts.append(every.join(held, "partition", "left").select("operator", "name", "store", "partition", "keys").na.fill(0, ["keys"]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], SCHEMA)
