"""Correct a model's confidence by how often it was right.

The correction is the non-decreasing function of the confidence that comes closest to the observed hits
(isotonic regression). It works on the distinct confidences with their numbers of documents and hits. With
scores rounded to six decimals that is at most a million rows for a model, however many documents there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def isotonic_steps(counts: DataFrame) -> DataFrame:
    """``confidence, corrected`` for each distinct confidence of ``confidence, documents, hits``."""
    shares = counts.select("confidence", (F.col("hits") / F.col("documents")).alias("share"), F.col("documents").cast("double").alias("weight"))
    learner = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="weight", predictionCol="corrected")
    return learner.fit(shares).transform(shares).select("confidence", "corrected")


def calibrated(examples: DataFrame) -> DataFrame:
    """Correct the confidence of held-out examples by a function fitted to the others.

    ``examples`` has ``model, confidence, hit`` (boolean) and ``held_out``. Returns ``model, confidence, documents, hits,
    corrected`` for the held-out ones. A confidence that the others don't have takes the correction of the next lower one, or of the lowest.
    """
    counts = examples.groupBy("model", "held_out", "confidence").agg(F.count(F.lit(1)).alias("documents"), F.count_if("hit").alias("hits")).checkpoint()
    models = [row.model for row in counts.where("not held_out").select("model").distinct().collect()]
    fitted = [isotonic_steps(counts.where((F.col("model") == model) & ~F.col("held_out"))).withColumn("model", F.lit(model)) for model in sorted(models)]
    if not fitted:
        return counts.where("false").select("model", "confidence", "documents", "hits", F.lit(0.0).alias("corrected"))
    steps = reduce(DataFrame.unionByName, fitted)
    known = counts.join(steps.withColumn("held_out", F.lit(False)), ["model", "confidence", "held_out"], "left")
    # Fitted confidences come before equal held-out ones.
    order = Window.partitionBy("model").orderBy("confidence", "held_out")
    lower = F.last("corrected", ignorenulls=True).over(order)
    lowest = F.min("corrected").over(Window.partitionBy("model"))
    found = known.withColumn("corrected", F.coalesce(lower, lowest)).where("held_out")
    return found.where("corrected is not null").select("model", "confidence", "documents", "hits", "corrected")


def reliability(found: DataFrame) -> DataFrame:
    """Per model and tenth of the confidence: documents, mean confidence before and after correction, and the observed share of hits."""
    n = F.sum("documents")

    def mean(column: str) -> F.Column:
        return (F.sum(F.col(column) * F.col("documents")) / n).alias(column)

    tenth = F.least(F.floor(F.col("confidence").cast("decimal(9,6)") * 10), F.lit(9)).cast("int").alias("bin")
    return found.groupBy("model", tenth).agg(n.alias("documents"), mean("confidence"), mean("corrected"), (F.sum("hits") / n).alias("observed"))
