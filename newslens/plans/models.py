"""Model training, model-based scoring jobs and model quality.

The published classifiers' weights are not available, so a replacement is
trained from the human judgments: per language, the consensus-labelled
documents' current texts. ``sentiment_models`` trains and saves one German
and one English model under the work folder and loads them, so the jobs run
exactly as they would with any saved model location.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.time import utc_day
from newslens.operators.calibration import calibrated, reliability
from newslens.operators.changes import all_current_documents
from newslens.operators.classifier import TextClassifierModel
from newslens.operators.judgments import consensus
from newslens.operators.sentiment import lower_result
from newslens.operators.unjudged import learn, share_right, word_features
from newslens.plans.common import changes_by_feed, lexicon_model, union_all
from newslens.plans.judgments import confusion
from newslens.plans.streams import scored_stream
from newslens.session import new_work_dir, work_root
from newslens.sources.feeds import ENGLISH, FORUM, GERMAN, FeedSpec
from newslens.sources.tables import read_archive, read_table, table_path
from newslens.streaming.batches import BATCH, read_batches, write_batch

# Which feeds train (and are scored by) each language's model.
MODEL_FEEDS = {"de": (GERMAN,), "en": (ENGLISH, FORUM)}
MODEL_LIMITS = {"de": GERMAN.token_limit, "en": ENGLISH.token_limit}

# The share of judged documents that are kept for testing, and the seed of that choice.
TEST_FRACTION, SEED = 0.2, 7

_trained: dict[tuple, dict[str, str]] = {}


class FeedModels:
    """A sentiment model per language, applied by feed."""

    def __init__(self, models: dict[str, TextClassifierModel]):
        self.models = models

    def score(self, df: DataFrame, feed: FeedSpec, text: str = "text", labels=None, out: str = "sentiment") -> DataFrame:
        return self.models[feed.lang].score(df, feed, text, labels, out)


def judged_documents(spark: SparkSession, data_dir: str, feeds: tuple[FeedSpec, ...]) -> DataFrame:
    """Current texts of judged documents with a consensus: ``feed, document_key, text, label``."""
    truth = consensus(read_table(spark, data_dir, "sentiment_judgments")).where(F.col("consensus").isNotNull())
    current = all_current_documents(changes_by_feed(spark, data_dir, feeds), fields=["text"])
    return current.join(truth.select("feed", "document_key", F.col("consensus").alias("label")), ["feed", "document_key"])


def save_trained_models(spark: SparkSession, data_dir: str, folder: str) -> dict[str, str]:
    """Train the German and English models on all judged documents and save them under ``folder``."""
    paths = {}
    for lang, feeds in MODEL_FEEDS.items():
        model = TextClassifierModel.fit(judged_documents(spark, data_dir, feeds), MODEL_LIMITS[lang])
        paths[lang] = posixpath.join(folder, f"sentiment-{lang}")
        model.save(paths[lang])
    return paths


def load_models(spark: SparkSession, paths: dict[str, str]) -> FeedModels:
    return FeedModels({lang: TextClassifierModel.load(spark, path) for lang, path in paths.items()})


def sentiment_models(spark: SparkSession, data_dir: str) -> FeedModels:
    """The German and English models for ``data_dir``, trained again whenever a file of its tables is new."""
    tables = ("sentiment_judgments", *(feed.table for feeds in MODEL_FEEDS.values() for feed in feeds))
    # One row for each file; their contents aren't read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, table) for table in tables])
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    key = (work_root(spark), data_dir, state)
    if key not in _trained:
        _trained[key] = save_trained_models(spark, data_dir, new_work_dir(spark, "models"))
    return load_models(spark, _trained[key])


def is_held_out(fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Whether a judged document is kept for testing: by document, so that none is on both sides however often its rows are read."""
    return F.pmod(F.xxhash64(F.lit(seed), "feed", "document_key"), F.lit(1000)) < round(1000 * fraction)


def train_sentiment_classifier(spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Fit a model per language on a training split and report held-out accuracy.

    Returns ``model, feeds, train_documents, test_documents, accuracy,
    majority_accuracy, model_path``; the evaluated model is saved at
    ``model_path``. ``majority_accuracy`` is the accuracy of always
    predicting the training split's commonest label, for comparison.
    """
    folder = new_work_dir(spark, "train_sentiment_classifier")
    rows = []
    for lang, feeds in MODEL_FEEDS.items():
        docs = judged_documents(spark, data_dir, feeds)
        held_out = is_held_out(test_fraction, seed)
        train, test = docs.where(~held_out), docs.where(held_out)
        train = train.cache()
        train_size = train.count()
        if train_size == 0:
            rows.append((lang, ",".join(f.name for f in feeds), 0, test.count(), None, None, None))
            train.unpersist()
            continue
        model = TextClassifierModel.fit(train, MODEL_LIMITS[lang])
        path = posixpath.join(folder, f"sentiment-{lang}")
        model.save(path)
        predicted = lower_result(model.score(test, feeds[0], labels=("positive", "negative", "neutral")))
        stats = predicted.agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("result") == F.col("label")).cast("double")).alias("acc")
        ).first()
        top = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()
        majority = predicted.agg(F.avg((F.col("label") == F.lit(top.label if top else None)).cast("double"))).first()[0]
        rows.append((lang, ",".join(f.name for f in feeds), train_size, stats.n, stats.acc, majority, path))
        train.unpersist()
    schema = "model string, feeds string, train_documents bigint, test_documents bigint, accuracy double, majority_accuracy double, model_path string"
    return spark.createDataFrame(rows, schema)


def german_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The German sentiment stream scored with the German model (512 tokens, lower-case labels); returns the results table."""
    return scored_stream(spark, data_dir, GERMAN, sentiment_models(spark, data_dir), "german_sentiment_stream")


def english_news_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English news sentiment stream scored with the English model (128 tokens, capitalised labels); returns the results table."""
    return scored_stream(spark, data_dir, ENGLISH, sentiment_models(spark, data_dir), "english_news_sentiment_stream")


def forum_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forum sentiment stream scored with the English model; returns the results table."""
    return scored_stream(spark, data_dir, FORUM, sentiment_models(spark, data_dir), "forum_sentiment_stream")


def backfill_archive(spark: SparkSession, archive: DataFrame, model, path: str) -> DataFrame:
    """Score every archive article with the German model as a new run of the label table at ``path``, and return that run.

    Each run has its own partition. So the run before stays readable until this one is complete, and after a crash.
    """
    scored = lower_result(model.score(archive.select("doc_oid", "text"), GERMAN))
    labels = scored.select("doc_oid", "result", "positive", "negative", "neutral")
    runs = read_batches(spark, path, labels.schema)
    run = (runs.agg(F.max(BATCH)).first()[0] or 0) + 1
    write_batch(labels, path, run)
    return read_batches(spark, path, labels.schema).where(F.col(BATCH) == run).drop(BATCH)


def archive_sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the archive with the German model into a label table keyed by ``doc_oid``.

    The table has one place in the work folder, and the latest run counts.
    """
    path = posixpath.join(work_root(spark), "newslens", "archive_sentiment")
    return backfill_archive(spark, read_archive(spark, data_dir), sentiment_models(spark, data_dir), path)


def model_scored_current_documents(spark: SparkSession, data_dir: str, with_first_time: bool = False) -> DataFrame:
    """Current documents of every feed scored by the feed's model, result lower-cased."""
    models = sentiment_models(spark, data_dir)
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        current = all_current_documents({feed: events}, fields=["text"], with_first_time=with_first_time)
        parts.append(lower_result(models.score(current, feed)))
    return union_all(parts)


def model_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily model label counts per feed by first-seen day over current documents."""
    docs = model_scored_current_documents(spark, data_dir, with_first_time=True)
    return docs.groupBy("feed", utc_day("first_time").alias("day"), "result").agg(F.count(F.lit(1)).alias("documents"))


def model_accuracy_vs_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the models' predictions against the human consensus, per feed."""
    truth = consensus(read_table(spark, data_dir, "sentiment_judgments"))
    predicted = model_scored_current_documents(spark, data_dir).select("feed", "document_key", "result")
    return confusion(truth, predicted)


def sentiment_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the lexicon's label is right at each confidence, before and after correcting it against human judgments.

    The correction is fitted to the training examples of ``train_sentiment_classifier`` and reported on its held-out ones.
    Texts without a score have no confidence and don't count.
    """
    model = lexicon_model(spark, data_dir)
    parts = []
    for lang, feeds in MODEL_FEEDS.items():
        scored = lower_result(model.score_feeds(judged_documents(spark, data_dir, feeds), feeds)).where("result is not null")
        parts.append(
            scored.select(
                F.lit(lang).alias("model"), is_held_out().alias("held_out"), (F.col("result") == F.col("label")).alias("hit"),
                F.round(F.greatest("positive", "negative", "neutral"), 6).alias("confidence"),
            )
        )
    return reliability(calibrated(union_all(parts)))


def learning_examples(spark: SparkSession, data_dir: str, lang: str) -> DataFrame:
    """Word counts of all texts that the model of ``lang`` may learn from or be tested on.

    ``label`` and ``held_out`` are those of judged documents, and ``digit`` deals them into sixteenths. The texts without a label
    are the other current documents and the archive's articles of the language, but none that equals a held-out text.
    """
    feeds = MODEL_FEEDS[lang]
    judged = judged_documents(spark, data_dir, feeds).select("feed", "document_key", "label")
    current = all_current_documents(changes_by_feed(spark, data_dir, feeds), fields=["text"]).select("feed", "document_key", "text")
    docs = current.join(judged, ["feed", "document_key"], "left").withColumn("held_out", F.col("label").isNotNull() & is_held_out())
    english = F.coalesce(F.col("crawl.lang") == "en", F.lit(False))
    archive = read_archive(spark, data_dir).where(english if lang == "en" else ~english).select("text")
    digit = F.conv(F.substring("document_key", -2, 1), 16, 10).cast("int").alias("digit")
    docs = docs.select("text", "label", "held_out", digit).unionByName(archive.withColumn("held_out", F.lit(False)), allowMissingColumns=True)
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    tested = docs.where("held_out").select("text_hash").distinct().withColumn("tested", F.lit(True))
    docs = docs.join(tested, "text_hash", "left").where("held_out or label is not null or tested is null")
    return word_features(docs.drop("text_hash", "tested"), MODEL_LIMITS[lang])


def judging_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each language's model by the share of judged documents it learns from, with and without unjudged texts."""
    work_root(spark)
    examples = {lang: learning_examples(spark, data_dir, lang).checkpoint() for lang in MODEL_FEEDS}

    def measure(case: tuple[str, int, int]) -> tuple:
        lang, percent, digits = case
        docs, test = examples[lang].where("not held_out"), examples[lang].where("held_out")
        used = F.col("label").isNotNull() & (F.col("digit") < digits)
        judged, others = docs.where(used), docs.where(~used)
        n, tests = judged.count(), test.count()
        right = [share_right(learn(judged, texts), test) if n and tests else None for texts in (None, others)]
        return lang, percent, n, tests, *right

    cases = [(lang, percent, digits) for lang in MODEL_FEEDS for percent, digits in ((12, 2), (25, 4), (50, 8), (100, 16))]
    # The cases don't depend on each other, and each runs many small jobs.
    with ThreadPoolExecutor(len(cases)) as pool:
        rows = [row for row in pool.map(measure, cases)]
    learnable = {row[0] for row in rows if row[1] == 100 and row[2]}
    schema = "model string, percent int, train_documents bigint, test_documents bigint, accuracy_judged double, accuracy_with_unjudged double"
    return spark.createDataFrame([row for row in rows if row[0] in learnable], schema)
