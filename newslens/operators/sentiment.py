"""Applying a sentiment model to a table or stream.

A model is anything with ``score(df, text, feed, labels) -> df`` adding a
``sentiment`` struct column (``result, positive, negative, neutral``). Only
the text is scored. Two backends exist:

* ``LexiconModel`` - the stand-in linear model: per-class term weights summed
  over the first N tokens, then softmax. Native expressions only, exact and
  deterministic.
* ``newslens.operators.classifier.TextClassifierModel`` - a trained Spark ML
  pipeline, loaded once and applied on executors.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.sentiment import (
    SENTIMENT_FIELDS,
    choose_label,
    lexicon_class_sums,
    sentiment_struct,
    softmax3,
)
from newslens.functions.text import head_tokens, tokenize
from newslens.sources.feeds import FeedSpec
from newslens.sources.lexicon import Lexicon, load_lexicons


class SentimentModel(Protocol):
    def score(self, df: DataFrame, feed: FeedSpec, text: str = "text", labels: tuple[str, str, str] | None = None, out: str = "sentiment") -> DataFrame: ...


class LexiconModel:
    """The linear stand-in model, one lexicon per language."""

    def __init__(self, lexicons: dict[str, Lexicon]):
        self.lexicons = lexicons

    @classmethod
    def from_entries(cls, entries: DataFrame, langs: tuple[str, ...] = ("de", "en")) -> "LexiconModel":
        return cls(load_lexicons(entries, langs))

    def score(self, df: DataFrame, feed: FeedSpec, text: str = "text", labels: tuple[str, str, str] | None = None, out: str = "sentiment") -> DataFrame:
        """Add the sentiment struct of ``text``, computed in stages so each step runs once."""
        names = labels or feed.labels
        lexicon = self.lexicons[feed.lang]
        cols = df.columns
        tmp_tok, tmp_sum = f"__{out}_tokens", f"__{out}_sums"
        staged = df.withColumn(tmp_tok, head_tokens(F.col(text), feed.token_limit))
        staged = staged.withColumn(tmp_sum, lexicon_class_sums(F.col(tmp_tok), lexicon, feed.token_limit))
        p, n, u = (F.col(f"{tmp_sum}.{c}") for c in ("p", "n", "u"))
        sp, sn, su = softmax3(p, n, u)
        scored = F.size(F.col(tmp_tok)) > 0
        return staged.select(*cols, sentiment_struct(scored, choose_label(p, n, u, names), sp, sn, su).alias(out))


    def score_feeds(
        self,
        df: DataFrame,
        feeds: tuple[FeedSpec, ...],
        feed_col: str = "feed",
        text: str = "text",
        labels: tuple[str, str, str] | None = None,
        out: str = "sentiment",
    ) -> DataFrame:
        """Score rows of several feeds at once; ``feed_col`` names each row's feed.

        Token limit, lexicon and label spelling follow the row's feed through
        ``CASE`` expressions, so only the matching branch runs per row and the
        rows stay in one plan.
        """
        def by_feed(make):
            expr = None
            for feed in feeds:
                cond = F.col(feed_col) == F.lit(feed.name)
                expr = F.when(cond, make(feed)) if expr is None else expr.when(cond, make(feed))
            return expr

        cols = df.columns
        tmp_tok, tmp_sum = f"__{out}_tokens", f"__{out}_sums"
        staged = df.withColumn(tmp_tok, by_feed(lambda f: head_tokens(F.col(text), f.token_limit)))
        staged = staged.withColumn(
            tmp_sum, by_feed(lambda f: lexicon_class_sums(F.col(tmp_tok), self.lexicons[f.lang], f.token_limit))
        )
        p, n, u = (F.col(f"{tmp_sum}.{c}") for c in ("p", "n", "u"))
        sp, sn, su = softmax3(p, n, u)
        label = by_feed(lambda f: choose_label(p, n, u, labels or f.labels))
        scored = F.coalesce(F.size(F.col(tmp_tok)), F.lit(0)) > 0
        return staged.select(*cols, sentiment_struct(scored, label, sp, sn, su).alias(out))


def project_scored(df: DataFrame, feed: FeedSpec, sentiment: str = "sentiment") -> DataFrame:
    """The feed's output: pass-through fields in output order, then result and scores."""
    return df.select(*feed.output_fields, *[F.col(f"{sentiment}.{c}").alias(c) for c in SENTIMENT_FIELDS])


def score_table(df: DataFrame, model: SentimentModel, feed: FeedSpec) -> DataFrame:
    """Score a table (or stream) of feed documents and project the feed's output."""
    return project_scored(model.score(df, feed), feed)


def score_by_language(df: DataFrame, models: dict[str, SentimentModel], feeds: dict[str, FeedSpec], language: Column, text: str = "text") -> DataFrame:
    """Score each row's text with the model that ``language`` names; adds ``model`` and the sentiment fields.

    Every model sees only the texts of its own language, so the table is read once and no text is
    scored twice.
    """
    out = df.withColumn("model", language)
    found = []
    for name, model in models.items():
        own, score = f"__text_{name}", f"__score_{name}"
        out = model.score(out.withColumn(own, F.when(F.col("model") == name, F.col(text))), feeds[name], own, out=score).drop(own)
        found.append(score)
    return out.select(*df.columns, "model", *[F.coalesce(*[F.col(f"{score}.{c}") for score in found]).alias(c) for c in SENTIMENT_FIELDS])


def score_whole_texts(docs: DataFrame, model: LexiconModel, feeds: tuple[FeedSpec, ...]) -> DataFrame:
    """Score texts to their end, in passages of the model's input limit, and average the scores by passage length.

    ``docs`` has ``feed, document_key, text, cut_result``. Returns these but the text, with ``passages``, the mean scores and the
    ``result`` of the highest after rounding to six decimals.
    """
    limit = None
    for feed in feeds:
        own = F.col("feed") == feed.name
        limit = F.when(own, feed.token_limit) if limit is None else limit.when(own, feed.token_limit)
    docs = docs.select("feed", "document_key", "cut_result", tokenize(F.col("text")).alias("tokens"), limit.alias("limit")).where(F.size("tokens") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.size("tokens"), F.col("limit")))
    passages = docs.select("*", starts.alias("start")).select("feed", "document_key", "cut_result", F.slice("tokens", F.col("start"), F.col("limit")).alias("passage"))
    # Tokens joined by spaces give the same tokens again.
    passages = passages.select("feed", "document_key", "cut_result", F.size("passage").alias("length"), F.array_join("passage", " ").alias("text"))
    scored = lower_result(model.score_feeds(passages, feeds))
    means = [(F.sum(F.col(c) * F.col("length")) / F.sum("length")).alias(c) for c in ("positive", "negative", "neutral")]
    found = scored.groupBy("feed", "document_key", "cut_result").agg(F.count(F.lit(1)).alias("passages"), *means)
    label = choose_label(*[F.round(c, 6) for c in ("positive", "negative", "neutral")], ("positive", "negative", "neutral"))
    return found.select("feed", "document_key", "passages", "positive", "negative", "neutral", label.alias("result"), "cut_result")


def lower_result(df: DataFrame, sentiment: str = "sentiment") -> DataFrame:
    """Flatten a sentiment struct with the result lower-cased."""
    return df.select(
        *[c for c in df.columns if c != sentiment],
        F.lower(F.col(f"{sentiment}.result")).alias("result"),
        F.col(f"{sentiment}.positive").alias("positive"),
        F.col(f"{sentiment}.negative").alias("negative"),
        F.col(f"{sentiment}.neutral").alias("neutral"),
    )
