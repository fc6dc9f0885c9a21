"""Distinct words of any span of days from stored daily summaries.

A day's summary is a HyperLogLog sketch of its words. Sketches of several days can be merged, and
then count a word once that was used on several days. Each day has its own partition, so a new
day adds its summary and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.words import explode_clean_words

#: Base-2 logarithm of a sketch's registers. With 14 the standard error is 0.8 %, in about 8 kB a day.
PRECISION = 14


def write_daily_words(docs: DataFrame, path: str, stopwords: Sequence[str]) -> None:
    """Store a sketch of the cleaned words for each ``feed`` and ``day`` of ``docs``, in place of earlier ones of these days."""
    # A day whose texts have no words has an empty sketch.
    days = docs.select("feed", "day", F.lit(None).cast("string").alias("word"))
    # Repeats go first, as a sketch takes longer over a word than a hash table does.
    words = explode_clean_words(docs, stopwords, keep=["feed", "day"]).unionByName(days).distinct()
    sketches = words.groupBy("day", "feed").agg(F.hll_sketch_agg("word", PRECISION).alias("words"))
    sketches.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def distinct_words(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Different words in the last so many days, for each feed and every day from its first to its last.

    Returns ``feed, day`` and ``words_<span>`` for each span. Days without a stored sketch count as empty.
    """
    ends = sketches.groupBy("feed").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = ends.select("feed", F.explode(F.sequence("first", "last")).alias("day"))
    reach = sketches.select("feed", "words", F.col("day").alias("used"), F.explode(F.sequence("day", F.date_add("day", max(spans) - 1))).alias("day"))
    in_span = {span: F.when(F.date_diff("day", "used") < span, F.col("words")) for span in spans}
    merged = reach.groupBy("feed", "day").agg(*[F.hll_sketch_estimate(F.hll_union_agg(words)).alias(f"words_{span}") for span, words in in_span.items()])
    return days.join(merged, ["feed", "day"], "left").na.fill(0)
