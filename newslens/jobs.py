"""Command-line jobs: ``spark-submit newslens/jobs.py <job> ...`` or ``python -m newslens.jobs <job> ...``.

* ``sentiment``     - follow a feed's change stream, score each full document,
                      append labelled rows (one job per feed).
* ``sentiment-all`` - the same for all feeds, with every location and login taken
                      from one settings file (see ``newslens.settings``).
* ``current-state`` - keep a feed's current-state table from its change stream.
* ``score``         - score a whole collection in one batch run and append the rows.
* ``word-count``    - the most common cleaned words of a collection.
* ``train``         - fit German and English sentiment models from judgments.

Locations are plain arguments, so any Spark file system or connector works.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.operators.changes import conform_documents
from newslens.operators.quality import split_valid
from newslens.operators.classifier import TextClassifierModel
from newslens.operators.sentiment import LexiconModel, SentimentModel, score_table
from newslens.plans.models import save_trained_models
from newslens.plans.words import most_common_words
from newslens.session import build_session
from newslens.settings import read_settings
from newslens.sources.feeds import NEWS_FEEDS, FeedSpec, feed_by_name
from newslens.sources.stopwords import default_stopwords, load_stopwords, read_stopword_file
from newslens.sources.tables import read_change_stream, read_collection
from newslens.streaming.jobs import sentiment_rows, start_current_state, start_sentiment_jobs
from newslens.streaming.sinks import append_rows, append_stream


def _trigger(args) -> dict | None:
    return {"availableNow": True} if args.available_now else None


def _options(pairs: list[str] | None) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs or [])


def _source_options(args) -> dict[str, str]:
    opts = _options(args.source_option)
    if args.max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(args.max_files_per_trigger)
    return opts


def _model(spark: SparkSession, args, feed: FeedSpec) -> SentimentModel:
    if args.lexicon:
        return LexiconModel.from_entries(spark.read.parquet(args.lexicon), (feed.lang,))
    return TextClassifierModel.load(spark, args.model)


def _wait(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for all queries, but no longer than until one fails."""
    while any(query.isActive for query in queries):
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
    for query in queries:
        query.awaitTermination()


def run_sentiment(args) -> None:
    spark = build_session(app_name=f"newslens-sentiment-{args.feed}")
    feed = feed_by_name(args.feed)
    model = _model(spark, args, feed)
    events = read_change_stream(spark, args.source, feed, fmt=args.format, file_name=args.file_name, options=_source_options(args))
    queries = []
    if args.quarantine:
        events, failing = split_valid(events, feed, text_required=feed in NEWS_FEEDS)
        queries.append(append_stream(failing, args.quarantine, f"{args.checkpoint.rstrip('/')}-quarantine", trigger=_trigger(args)))
    rows = sentiment_rows(events, feed, model)
    queries.append(append_stream(rows, args.sink, args.checkpoint, fmt=args.sink_format, options=_options(args.sink_option), trigger=_trigger(args)))
    _wait(spark, queries)


def run_all_sentiment(args) -> None:
    spark = build_session(app_name="newslens-sentiment-all")
    _wait(spark, start_sentiment_jobs(spark, read_settings(args.settings), _trigger(args)))


def run_current_state(args) -> None:
    spark = build_session(app_name=f"newslens-current-{args.feed}")
    feed = feed_by_name(args.feed)
    events = read_change_stream(spark, args.source, feed, fmt=args.format, file_name=args.file_name, options=_source_options(args))
    start_current_state(events, feed, args.table, args.checkpoint, trigger=_trigger(args)).awaitTermination()


def run_score(args) -> None:
    spark = build_session(app_name=f"newslens-score-{args.feed}")
    feed = feed_by_name(args.feed)
    docs = read_collection(spark, args.source, fmt=args.format, options=_options(args.source_option))
    rows = score_table(conform_documents(docs, feed), _model(spark, args, feed), feed)
    append_rows(rows, args.sink, fmt=args.sink_format, options=_options(args.sink_option))


def run_word_count(args) -> None:
    spark = build_session(app_name="newslens-word-count")
    docs = read_collection(spark, args.source, fmt=args.format, options=_options(args.source_option))
    stop = load_stopwords(read_stopword_file(spark, args.stopwords)) if args.stopwords else default_stopwords()
    top = most_common_words(docs.select(F.col(args.text_column).alias("text")), stop, k=args.k)
    top.write.mode("overwrite").format(args.output_format).options(**_options(args.output_option)).save(args.output)


def run_train(args) -> None:
    spark = build_session(app_name="newslens-train")
    for lang, path in save_trained_models(spark, args.data_dir, args.output).items():
        print(f"{lang}\t{path}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="newslens.jobs", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    def stream_args(sp):
        sp.add_argument("--feed", required=True, choices=["german", "english", "forum"])
        sp.add_argument("--source", required=True, help="folder (or connector location) receiving change events")
        sp.add_argument("--format", default="parquet")
        sp.add_argument("--file-name", help="only files with this name (glob) in the source folder")
        sp.add_argument("--source-option", action="append", help="key=value reader option, repeatable")
        sp.add_argument("--max-files-per-trigger", type=int)
        sp.add_argument("--checkpoint", required=True)
        sp.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    def scoring_args(sp):
        sp.add_argument("--sink", required=True)
        sp.add_argument("--sink-format", default="parquet")
        sp.add_argument("--sink-option", action="append", help="key=value writer option, repeatable")
        model = sp.add_mutually_exclusive_group(required=True)
        model.add_argument("--model", help="saved model folder")
        model.add_argument("--lexicon", help="Parquet table of lexicon entries (stand-in linear model)")

    s = sub.add_parser("sentiment")
    stream_args(s)
    scoring_args(s)
    s.add_argument("--quarantine", help="folder for events that break the feed's rules; without it they are scored too")
    s.set_defaults(run=run_sentiment)

    a = sub.add_parser("sentiment-all")
    a.add_argument("--settings", required=True, help="TOML file with the connection, the model and each feed's tables")
    a.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    a.set_defaults(run=run_all_sentiment)

    b = sub.add_parser("score")
    b.add_argument("--feed", required=True, choices=["german", "english", "forum"], help="whose fields, language and output the collection has")
    b.add_argument("--source", required=True)
    b.add_argument("--format", default="parquet")
    b.add_argument("--source-option", action="append", help="key=value reader option, repeatable")
    scoring_args(b)
    b.set_defaults(run=run_score)

    c = sub.add_parser("current-state")
    stream_args(c)
    c.add_argument("--table", required=True)
    c.set_defaults(run=run_current_state)

    w = sub.add_parser("word-count")
    w.add_argument("--source", required=True)
    w.add_argument("--format", default="parquet")
    w.add_argument("--source-option", action="append", help="key=value reader option, repeatable")
    w.add_argument("--text-column", default="text")
    w.add_argument("--stopwords", help="text file, one stop word per line (default: Spark's English and German lists)")
    w.add_argument("--k", type=int, default=20)
    w.add_argument("--output", required=True)
    w.add_argument("--output-format", default="parquet")
    w.add_argument("--output-option", action="append", help="key=value writer option, repeatable")
    w.set_defaults(run=run_word_count)

    t = sub.add_parser("train")
    t.add_argument("--data-dir", required=True)
    t.add_argument("--output", required=True)
    t.set_defaults(run=run_train)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
