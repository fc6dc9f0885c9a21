"""Sentiment columns shared by every model backend.

A model's result is one struct ``result, positive, negative, neutral``.
``result`` names the highest-scoring class with ties going to neutral, then
positive, then negative, spelled as the feed's labels; the scores are class
probabilities. Text without tokens gets a null result and null scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.sources.lexicon import Lexicon

SENTIMENT_FIELDS = ("result", "positive", "negative", "neutral")


def choose_label(pos: Column, neg: Column, neu: Column, labels: tuple[str, str, str]) -> Column:
    """Name of the largest of three class values; ties to neutral, then positive, then negative."""
    positive, negative, neutral = labels
    return (
        F.when((neu >= pos) & (neu >= neg), F.lit(neutral))
        .when(pos >= neg, F.lit(positive))
        .otherwise(F.lit(negative))
    )


def softmax3(pos: Column, neg: Column, neu: Column) -> tuple[Column, Column, Column]:
    """exp(x) / sum(exp) of three numbers, shifted by their maximum so it cannot overflow."""
    top = F.greatest(pos, neg, neu)
    ep, en, eu = F.exp(pos - top), F.exp(neg - top), F.exp(neu - top)
    total = ep + en + eu
    return ep / total, en / total, eu / total


def sentiment_struct(
    scored: Column, result: Column, positive: Column, negative: Column, neutral: Column
) -> Column:
    """The sentiment struct, all null where ``scored`` is false."""
    def keep(c: Column) -> Column:
        return F.when(scored, c)

    return F.struct(
        keep(result).alias("result"),
        keep(positive).cast("double").alias("positive"),
        keep(negative).cast("double").alias("negative"),
        keep(neutral).cast("double").alias("neutral"),
    )


def lexicon_class_sums(tokens: Column, lexicon: Lexicon, limit: int) -> Column:
    """Struct ``p, n, u``: per-class weight totals over the first ``limit`` tokens.

    Each token adds the weights of the entry whose term equals it exactly;
    tokens without an entry add nothing. Tokens are first filtered by a
    literal set membership test (a hash lookup), so the term-to-weights map
    is only consulted for the few tokens that are lexicon hits.
    """
    zero = F.struct(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("u"))
    if not lexicon.weights:
        return zero
    terms = list(lexicon.weights)
    hits = F.filter(F.slice(tokens, 1, limit), lambda t: t.isin(terms))
    weights = F.map_from_arrays(
        F.array(*[F.lit(t) for t in terms]),
        F.array(*[F.array(*[F.lit(w) for w in lexicon.weights[t]]) for t in terms]),
    )

    def add(acc: Column, token: Column) -> Column:
        w = F.try_element_at(weights, token)
        return F.struct(
            (acc["p"] + F.coalesce(w[0], F.lit(0))).alias("p"),
            (acc["n"] + F.coalesce(w[1], F.lit(0))).alias("n"),
            (acc["u"] + F.coalesce(w[2], F.lit(0))).alias("u"),
        )

    return F.aggregate(hits, zero, add)


def annotation_sentiment(annotations: Column, score_keys: tuple[str, str, str]) -> Column:
    """Sentiment struct from annotation-shaped classifier output.

    ``annotations`` is an array of ``struct<result: string, metadata:
    map<string, string>>``; the first entry holds the label and a map from
    class name to score. ``score_keys`` name the positive, negative and
    neutral entries (``positive`` or ``Positive`` depending on the model). An
    empty array, a missing key or a score that is not a number gives null,
    never an error.
    """
    first = F.get(annotations, 0)
    meta = first["metadata"]
    scores = [F.try_element_at(meta, F.lit(k)).try_cast("double") for k in score_keys]
    return F.struct(
        first["result"].alias("result"),
        scores[0].alias("positive"),
        scores[1].alias("negative"),
        scores[2].alias("neutral"),
    )
