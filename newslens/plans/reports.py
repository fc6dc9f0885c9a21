"""Sentiment and vocabulary reports over the current documents of the feeds.

The base table is the current version of every document (current version
rule) scored with the stand-in lexicon model, labels in lower case. Reports
aggregate it per feed, day, week, category, outlet or linked article.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import clean_label, is_blank, is_stopword, tokenize
from newslens.functions.time import seconds_between, utc_day, utc_week_start
from newslens.operators.changes import (
    all_current_documents,
    current_versions,
    dedupe_events,
    has_document,
)
from newslens.operators.sentiment import lower_result, score_whole_texts
from newslens.operators.vocabulary import distinct_words, write_daily_words
from newslens.operators.words import explode_clean_words, ranked, top_words_per_group, word_counts
from newslens.plans.common import (
    changes_by_feed,
    lexicon_model,
    stopwords,
    union_all,
    write_work_table,
)
from newslens.session import new_work_dir
from newslens.sources.feeds import FEEDS, FORUM, NEWS_FEEDS, FeedSpec
from newslens.sources.tables import read_archive

LABELS = ("positive", "negative", "neutral")
WITH_ARCHIVE = (*(feed.name for feed in FEEDS), "archive")


def scored_current_documents(
    spark: SparkSession,
    data_dir: str,
    feeds: tuple[FeedSpec, ...] = FEEDS,
    with_first_time: bool = False,
    fields: tuple[str, ...] = (),
) -> DataFrame:
    """Current documents of ``feeds`` with ``text``, ``fields``, ``result`` (lower case) and the three scores."""
    model = lexicon_model(spark, data_dir)
    current = all_current_documents(changes_by_feed(spark, data_dir, feeds), ("text", *fields), with_first_time)
    return lower_result(model.score_feeds(current, feeds))


def current_documents(
    spark: SparkSession, data_dir: str, feeds: tuple[FeedSpec, ...] = FEEDS, fields: tuple[str, ...] = ()
) -> DataFrame:
    """Current documents of ``feeds`` with ``text`` and ``fields``, unscored."""
    return all_current_documents(changes_by_feed(spark, data_dir, feeds), ("text", *fields))


def current_document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lexicon sentiment of every current document and return the table."""
    scored = scored_current_documents(spark, data_dir).select(
        "feed", "document_key", "result", "positive", "negative", "neutral"
    )
    return write_work_table(spark, scored, "current_document_sentiment")


def whole_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment of every current document's whole text, beside that of the part that the model reads."""
    docs = scored_current_documents(spark, data_dir).where("result is not null")
    docs = docs.select("feed", "document_key", "text", F.col("result").alias("cut_result"))
    return score_whole_texts(docs, lexicon_model(spark, data_dir), FEEDS)


def label_counts(result: str = "result") -> list:
    """``scored`` and per-label counts of a lower-case result column."""
    r = F.col(result)
    return [F.count(r).alias("scored")] + [F.count(F.when(r == label, F.lit(1))).alias(label) for label in LABELS]


def daily_sentiment_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents per feed, first-seen UTC day and result (null result its own value)."""
    docs = scored_current_documents(spark, data_dir, with_first_time=True)
    return docs.groupBy("feed", utc_day("first_time").alias("day"), "result").agg(
        F.count(F.lit(1)).alias("documents")
    )


def category_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and cleaned category: how current documents split into the labels."""
    docs = scored_current_documents(spark, data_dir, fields=("category",)).withColumn("category", clean_label("category"))
    out = docs.groupBy("feed", "category").agg(F.count(F.lit(1)).alias("documents"), *label_counts())
    return out.withColumn(
        "negative_share", F.when(F.col("scored") > 0, F.col("negative") / F.col("scored"))
    )


def weekly_sentiment_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean tone (positive minus negative) per feed and cleaned category."""
    docs = scored_current_documents(spark, data_dir, with_first_time=True, fields=("category",))
    return docs.groupBy(
        "feed", clean_label("category").alias("category"), utc_week_start("first_time").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("result").alias("scored"),
        F.avg(F.col("positive") - F.col("negative")).alias("tone"),
    )


def sentiment_flips_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose label differs between their first and latest version.

    Every version is scored where it is read (the model reads only a prefix of
    the text), so the shuffles carry a label per event instead of texts.
    """
    model = lexicon_model(spark, data_dir)
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        versions = events.where(has_document()).select("event_id", "cluster_time", "document_key", "full_document.text")
        labelled = model.score(versions, feed).select(
            "event_id", "cluster_time", "document_key", F.lower(F.col("sentiment.result")).alias("result")
        )
        order = F.struct("cluster_time", "event_id")
        ends = dedupe_events(labelled).groupBy("document_key").agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("result", order).alias("first_result"),
            F.max_by("result", order).alias("last_result"),
        )
        parts.append(ends.select(F.lit(feed.name).alias("feed"), "*"))
    flips = union_all(parts)
    return flips.where((F.col("versions") >= 2) & ~F.col("first_result").eqNullSafe(F.col("last_result"))).select(
        "feed", "document_key", "versions", "first_result", "last_result"
    )


def most_negative_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` current news articles per news feed with the highest negative score."""
    # Scores are null exactly when the text has no tokens; testing the text keeps the
    # filter cheap (a filter on the score would be pushed below the scoring and repeat it).
    docs = scored_current_documents(spark, data_dir, NEWS_FEEDS, fields=("title",)).where(~is_blank(F.col("text")))
    top = ranked(docs, [F.col("negative").desc(), F.col("document_key").asc()], k, ["feed"])
    return top.select("feed", "rank", "document_key", "title", "negative")


def outlet_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts per cleaned outlet name across all feeds."""
    docs = scored_current_documents(spark, data_dir, fields=("source",))
    return docs.groupBy(clean_label("source").alias("source")).agg(
        F.count(F.lit(1)).alias("documents"), *label_counts()
    )


def linked_discussion_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current news article linked by current forum posts, with the posts' label counts.

    Posts are first reduced to one row per url (partial aggregation absorbs a
    heavily linked url), then joined to the articles on url.
    """
    docs = scored_current_documents(spark, data_dir, fields=("url",))
    posts = docs.where((F.col("feed") == "forum") & F.col("url").isNotNull())
    per_url = posts.groupBy("url").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(F.col("result") == label, F.lit(1))).alias(f"posts_{label}") for label in LABELS],
    )
    articles = docs.where(F.col("feed").isin("german", "english") & F.col("url").isNotNull()).select(
        "feed", "document_key", "url", F.col("result").alias("article_result")
    )
    return articles.join(per_url, "url").select(
        "feed", "document_key", "url", "article_result", "posts", "posts_positive", "posts_negative", "posts_neutral"
    )


def top_words_by_sentiment(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` commonest cleaned words among current documents of each label."""
    # Same rows as ``result IS NOT NULL`` without scoring twice (see most_negative_articles).
    docs = scored_current_documents(spark, data_dir).where(~is_blank(F.col("text")))
    words = explode_clean_words(docs, stopwords(spark, data_dir), keep=["result"])
    return top_words_per_group(word_counts(words, ["result"]), ["result"], k)


def top_words_per_feed(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` commonest cleaned words of each feed's current documents."""
    words = explode_clean_words(current_documents(spark, data_dir), stopwords(spark, data_dir), keep=["feed"])
    return top_words_per_group(word_counts(words, ["feed"]), ["feed"], k)


def top_words_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest cleaned words per feed and cleaned category."""
    docs = current_documents(spark, data_dir, fields=("category",)).withColumn("category", clean_label("category"))
    words = explode_clean_words(docs, stopwords(spark, data_dir), keep=["feed", "category"])
    return top_words_per_group(word_counts(words, ["feed", "category"]), ["feed", "category"], k)


def feed_and_archive_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, text``: current documents of the three feeds plus every archive row as 'archive'."""
    current = current_documents(spark, data_dir).select("feed", "text")
    archive = read_archive(spark, data_dir).select(F.lit("archive").alias("feed"), "text")
    return current.unionByName(archive)


def with_every_feed(df: DataFrame, feeds: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """One row for each of ``feeds``; a feed without a row in ``df`` gets one with zero ``counts``."""
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name in feeds])).alias("feed"))
    return names.join(df, "feed", "left").fillna(0, list(counts)).select(*df.columns)


def stopword_share_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tokens that are stop words, per feed and for the archive."""
    stop = stopwords(spark, data_dir)
    tokens = feed_and_archive_texts(spark, data_dir).select("feed", tokenize(F.col("text")).alias("t"))
    per_doc = tokens.select(
        "feed", F.size("t").alias("n"), F.size(F.filter("t", lambda x: is_stopword(x, stop))).alias("s")
    )
    out = per_doc.groupBy("feed").agg(F.sum("n").cast("long").alias("tokens"), F.sum("s").cast("long").alias("stopwords"))
    out = with_every_feed(out, WITH_ARCHIVE, ["tokens", "stopwords"])
    return out.withColumn("share", F.when(F.col("tokens") > 0, F.col("stopwords") / F.col("tokens")))


def vocabulary_size_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, total words, distinct words and once-used words per feed and the archive."""
    texts = feed_and_archive_texts(spark, data_dir)
    docs = texts.groupBy("feed").agg(F.count(F.lit(1)).alias("documents"))
    counts = word_counts(explode_clean_words(texts, stopwords(spark, data_dir), keep=["feed"]), ["feed"])
    vocab = counts.groupBy("feed").agg(
        F.sum("count").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("count") == 1, F.lit(1))).alias("singletons"),
    )
    # One row per feed on each side: four rows at any data size.
    out = with_every_feed(docs, WITH_ARCHIVE, ["documents"]).join(F.broadcast(vocab), "feed", "left")
    return out.select(
        "feed",
        "documents",
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        F.coalesce("singletons", F.lit(0)).cast("long").alias("singletons"),
    )


def truncation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: current documents, scoreable ones, and those longer than the model's input limit."""
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        n = F.size(tokenize(F.col("text")))
        docs = current_versions(events, feed, ["text"]).select(n.alias("n"))
        parts.append(
            docs.agg(
                F.count(F.lit(1)).alias("documents"),
                F.count(F.when(F.col("n") > 0, F.lit(1))).alias("scored"),
                F.count(F.when(F.col("n") > feed.token_limit, F.lit(1))).alias("over_limit"),
                F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_tokens"),
            ).select(F.lit(feed.name).alias("feed"), F.lit(feed.token_limit).alias("limit"), "*")
        )
    return union_all(parts)


def document_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate token-length quantiles (rank error at most documents/accuracy) per feed."""
    docs = current_documents(spark, data_dir).select("feed", F.size(tokenize(F.col("text"))).cast("long").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = docs.groupBy("feed").agg(F.count(F.lit(1)).alias("documents"), q.alias("q"), F.max("n").alias("max_tokens"))
    return out.select("feed", "documents", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_tokens")


def ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact event count and approximate delivery-delay quantiles per feed."""
    parts = [
        dedupe_events(events.select("event_id", "cluster_time", "received_at")).select(
            F.lit(feed.name).alias("feed"), seconds_between("cluster_time", "received_at").alias("lag")
        )
        for feed, events in changes_by_feed(spark, data_dir).items()
    ]
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = union_all(parts).groupBy("feed").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    out = with_every_feed(out, [feed.name for feed in FEEDS], ["events"])
    return out.select("feed", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def new_documents(
    spark: SparkSession, data_dir: str, feeds: tuple[FeedSpec, ...] = FEEDS, after: Column | None = None
) -> DataFrame:
    """Distinct insert events with a full document, of ``after`` only later ones: ``feed, event_id, cluster_time, text``."""
    later = F.lit(True) if after is None else F.col("cluster_time") > after
    parts = [
        dedupe_events(
            events.where((F.col("operation_type") == "insert") & has_document() & later).select(
                "event_id", "cluster_time", "full_document.text"
            )
        ).select(F.lit(feed.name).alias("feed"), "*")
        for feed, events in changes_by_feed(spark, data_dir, feeds).items()
    ]
    return union_all(parts)


def trending_words(spark: SparkSession, data_dir: str, k: int = 20, min_recent: int = 20) -> DataFrame:
    """Words whose use in new documents rose most in the last week against the week before."""
    inserted = (F.col("operation_type") == "insert") & has_document()
    times = union_all([events.where(inserted).select("cluster_time") for events in changes_by_feed(spark, data_dir).values()])
    last = times.agg(F.unix_micros(F.max("cluster_time"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "rank int, word string, recent bigint, previous bigint, ratio double")
    # Whole days of 24 hours, whatever the session's clock does.
    week = 7 * 86_400_000_000
    window = new_documents(spark, data_dir, after=F.timestamp_micros(F.lit(last - 2 * week)))
    words = explode_clean_words(
        window.select((F.col("cluster_time") > F.timestamp_micros(F.lit(last - week))).alias("is_recent"), "text"),
        stopwords(spark, data_dir),
        keep=["is_recent"],
    )
    counts = words.groupBy("word").agg(
        F.count(F.when(F.col("is_recent"), F.lit(1))).alias("recent"),
        F.count(F.when(~F.col("is_recent"), F.lit(1))).alias("previous"),
    ).where(F.col("recent") >= min_recent)
    scored = counts.withColumn("ratio", (F.col("recent") + 1) / (F.col("previous") + 1))
    order = [F.col("ratio").desc(), F.col("recent").desc(), F.col("word").asc()]
    return ranked(scored.orderBy(*order).limit(k), order).select("rank", "word", "recent", "previous", "ratio")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog++ distinct cleaned words per feed and UTC day.

    Redelivered copies repeat words already seen, so the distinct estimate
    reads every full-document row as it is; only the event count is
    deduplicated, on narrow columns, and texts are never shuffled.
    """
    docs, events = [], []
    for feed, changes in changes_by_feed(spark, data_dir).items():
        full = changes.where(has_document())
        day = utc_day("cluster_time").alias("day")
        docs.append(full.select(F.lit(feed.name).alias("feed"), day, "full_document.text"))
        events.append(dedupe_events(full.select("event_id", "cluster_time")).select(F.lit(feed.name).alias("feed"), day))
    counts = union_all(events).groupBy("feed", "day").agg(F.count(F.lit(1)).alias("events"))
    words = explode_clean_words(union_all(docs), stopwords(spark, data_dir), keep=["feed", "day"])
    distinct = words.groupBy("feed", "day").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    out = counts.join(distinct, ["feed", "day"], "left")
    return out.select("feed", "day", "events", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"))


def rolling_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different cleaned words of each feed in the last 7 and 28 days, day by day, from stored daily summaries.

    Redelivered copies repeat words already counted, so they need not be removed.
    """
    docs = [
        events.where(has_document()).select(F.lit(feed.name).alias("feed"), utc_day("cluster_time").alias("day"), "full_document.text")
        for feed, events in changes_by_feed(spark, data_dir).items()
    ]
    path = new_work_dir(spark, "daily_words")
    write_daily_words(union_all(docs), path, stopwords(spark, data_dir))
    return distinct_words(spark.read.schema("feed string, words binary, day date").parquet(path), (7, 28))


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Forum words making up at least ``support`` of all cleaned forum words.

    One pass with a sketch of bounded size in every task. The sketch tracks enough words
    for a count to be wrong by less than a tenth of ``support``, so words are reported from
    nine tenths of it: none that reaches ``support`` is missing.
    """
    events = changes_by_feed(spark, data_dir, (FORUM,))[FORUM]
    docs = dedupe_events(events.where(has_document()).select("event_id", "full_document.text"))
    words = explode_clean_words(docs, stopwords(spark, data_dir))
    reported, tracked = math.ceil(1.25 / support), math.ceil(50 / support)
    found = words.agg(F.expr(f"approx_top_k(word, {reported}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    rows = found.select(F.explode("top").alias("t"), "total").select(F.col("t.item").alias("word"), "t.count", "total")
    return rows.where(F.col("count") >= 0.9 * support * F.col("total"))


def syndicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by two or more current documents of the feeds, such as wire copy across outlets.

    One row per such text: the first holder by ``(feed, document_key)``, the number of documents,
    the feeds and the number of distinct cleaned outlet names holding it, and its length. Rows are
    first narrowed to candidate (hash, length) groups with two or more documents, so the texts of
    unique documents are not shuffled a second time.
    """
    docs = current_documents(spark, data_dir, fields=("source",)).where(~is_blank(F.col("text"))).select(
        "feed", "document_key", "text", clean_label("source").alias("outlet"),
        F.xxhash64("text").alias("h"), F.length("text").alias("n"),
    )
    candidates = docs.groupBy("h", "n").count().where(F.col("count") >= 2).select("h", "n")
    repeated = docs.join(candidates, ["h", "n"], "left_semi")
    groups = repeated.groupBy("text").agg(
        F.min(F.struct("feed", "document_key")).alias("first"),
        F.count(F.lit(1)).alias("documents"),
        F.sort_array(F.collect_set("feed")).alias("feeds"),
        F.countDistinct("outlet").alias("outlets"),
    )
    return groups.where(F.col("documents") >= 2).select(
        F.col("first.feed").alias("first_feed"),
        F.col("first.document_key").alias("first_key"),
        "documents",
        "feeds",
        "outlets",
        F.length("text").cast("long").alias("chars"),
    )


def distinctive_words_per_category(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 5) -> DataFrame:
    """The ``k`` words most over-represented in each feed's cleaned category against the whole feed.

    ``lift`` is ln((count in category / words in category) / (count in feed / words in feed)) over
    current documents cleaned as in the word counts; words used fewer than ``min_count`` times in the
    category are left out. Ranked by lift, then count descending, then word.
    """
    docs = current_documents(spark, data_dir, fields=("category",)).withColumn("category", clean_label("category"))
    per_cat = word_counts(explode_clean_words(docs, stopwords(spark, data_dir), keep=["feed", "category"]), ["feed", "category"])
    per_word = per_cat.groupBy("feed", "word").agg(F.sum("count").alias("feed_count"))
    cat_totals = per_cat.groupBy("feed", "category").agg(F.sum("count").alias("category_words"))
    feed_totals = per_cat.groupBy("feed").agg(F.sum("count").alias("feed_words"))
    scored = (
        per_cat.where(F.col("count") >= min_count)
        .join(per_word, ["feed", "word"])
        .join(cat_totals, ["feed", "category"])
        # one row per feed: three rows at any size
        .join(F.broadcast(feed_totals), "feed")
        .withColumn(
            "lift",
            F.log((F.col("count") / F.col("category_words")) / (F.col("feed_count") / F.col("feed_words"))),
        )
    )
    order = [F.col("lift").desc(), F.col("count").desc(), F.col("word").asc()]
    return ranked(scored, order, k, ["feed", "category"]).select("feed", "category", "rank", "word", "count", "lift")
