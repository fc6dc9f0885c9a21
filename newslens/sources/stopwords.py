"""The stop-word list.

The list is a small configuration file, one word per line, matched ignoring
case. Lines are used exactly as written: a trailing space or carriage return,
a blank line or a comment line is kept and simply matches no token. The list
is model configuration of fixed size, so it is loaded once into the plan as a
literal set (Catalyst turns the membership test into a hash lookup) under a
hard size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word text file on any Spark file system as ``line_no, line``.

    Spark's text reader strips the line terminator (``\\n`` or ``\\r\\n``);
    other characters, trailing spaces included, are kept.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.withColumn("line_no", F.monotonically_increasing_id() + 1).select("line_no", "line")


def stopword_list(lines: DataFrame) -> DataFrame:
    """Distinct stop words as they are matched (lower case, untrimmed) with their line counts."""
    return lines.groupBy(F.lower(F.col("line")).alias("word")).agg(F.count(F.lit(1)).alias("lines"))


def load_stopwords(lines: DataFrame) -> list[str]:
    """Distinct lower-cased lines, a fixed word list that every task holds.

    Lower-casing happens in Spark so that tokens and stop words are folded
    by the same function.
    """
    words = lines.select(F.lower(F.col("line")).alias("word")).where(F.col("word").isNotNull()).distinct()
    return sorted(row.word for row in words.collect())


def default_stopwords(languages: tuple[str, ...] = ("english", "german")) -> list[str]:
    """Spark's bundled stop-word lists for ``languages``, lower-cased and distinct.

    The default when no stop-word file is given.
    """
    from pyspark.ml.feature import StopWordsRemover

    words: set[str] = set()
    for language in languages:
        words.update(w.lower() for w in StopWordsRemover.loadDefaultStopWords(language))
    return sorted(words)
