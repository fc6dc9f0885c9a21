"""Tables that a stream writes one micro-batch at a time.

Every micro-batch has its own partition and replaces just that one, so a batch that runs again after a
failure changes nothing. Rows are only ever added as batches; what holds now is worked out when the table is
read, by one grouped aggregation that is reduced before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
#: Column that marks a key as deleted, for tables whose rows can be.
DELETED = "deleted"


def write_batch(rows: DataFrame, path: str, batch: int, within: Sequence[str] = ()) -> None:
    """Write the rows of one micro-batch in place of any that the same batch wrote before.

    The columns ``within`` part the batch further.
    """
    numbered = rows.withColumn(BATCH, F.lit(batch).cast("long"))
    numbered.write.partitionBy(BATCH, *within).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a table with their number; no rows where none was written yet."""
    numbered = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(numbered).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], numbered)


def newest_rows(batches: DataFrame, keys: Sequence[str], order: Sequence[str] = (), first: bool = False) -> DataFrame:
    """The row that counts for each key: the last by ``order`` (or the ``first``), and of equals that of the latest batch.

    Without ``order``, the latest batch decides. Keys whose row is marked as deleted have none.
    """
    others = [c for c in batches.columns if c not in (*keys, BATCH)]
    pick = F.min_by if first else F.max_by
    found = batches.groupBy(*keys).agg(pick(F.struct(*others), F.struct(*order, BATCH)).alias("row")).select(*keys, "row.*")
    return found.where(~F.col(DELETED)).drop(DELETED) if DELETED in others else found
