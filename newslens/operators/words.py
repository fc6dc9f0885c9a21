"""Word counting over cleaned text.

For counting, tokens are exploded first and cleaned with scalar expressions
(stop-word hash lookup, regex delete, lower-case) so the whole chain from scan
to partial aggregate is one whole-stage-codegen pipeline with no Python.
Counts use a hash aggregate with a map-side partial count, so a word used a
billion times costs one row per map task in the shuffle. Top-k uses
``TakeOrderedAndProject`` (global) or a ranked window whose rank filter Spark
turns into a map-side group limit (per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import (
    ASCII_KEEP,
    is_stopword,
    tokenize,
    tokens_with_words,
)


def explode_tokens(df: DataFrame, text: str = "text", keep: Sequence[str] = (), position: bool = False) -> DataFrame:
    """One row per token occurrence (``token``; ``pos`` 0-based when asked)."""
    if position:
        return df.select(*keep, F.posexplode(tokenize(F.col(text))).alias("pos", "token"))
    return df.select(*keep, F.explode(tokenize(F.col(text))).alias("token"))


def explode_clean_words(
    df: DataFrame,
    stopwords: Sequence[str],
    text: str = "text",
    keep: Sequence[str] = (),
    keep_chars: str = ASCII_KEEP,
) -> DataFrame:
    """One row per cleaned word occurrence, in a single narrow stage.

    Each document is normalised with one regex pass (see ``tokens_with_words``);
    the stop-word test runs on the raw token of each exploded pair.
    """
    pairs = df.select(*keep, F.explode(tokens_with_words(tokenize(F.col(text)), keep_chars)).alias("p"))
    return (
        pairs.where(F.col("p.token").isNotNull() & ~is_stopword(F.col("p.token"), stopwords))
        .select(*keep, F.col("p.word").alias("word"))
        .where(F.col("word") != "")
    )


def word_counts(words: DataFrame, keys: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences per (keys..., word)."""
    return words.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None, partition: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` by ``order`` within ``partition``; keep ranks up to ``k``.

    The ``rank <= k`` filter on ``row_number`` lets Spark insert a map-side
    group limit before the shuffle, so no task ever sees more than ``k`` rows
    per group from each map partition.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(name) <= k)
    return out


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word ascending."""
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()]).select("word", "count")


def top_words_per_group(counts: DataFrame, groups: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent words per group with rank 1..k, ties by word ascending."""
    out = ranked(counts, [F.col("count").desc(), F.col("word").asc()], k, groups)
    return out.select(*groups, "rank", "word", "count")


def bigrams(words: Column) -> Column:
    """Array of ``struct(first, second)`` for neighbouring elements of a word array."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, pairs),
        F.slice(words, 2, pairs),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
