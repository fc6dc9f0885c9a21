"""newslens: news and forum sentiment and word-frequency analytics on Apache Spark.

The package reads change feeds of document collections (German news, English
news, forum posts) and batch collections of articles, labels text as positive,
negative or neutral with a pluggable model, keeps current-state tables, and
cleans corpora to rank their most common words. Everything is expressed as
DataFrame transforms so Catalyst plans the work and the same code runs on a
laptop or a large cluster.

Layout:

* ``sources``   - table and stream readers, feed specifications, stop words, lexicon
* ``functions`` - column expressions: tokenizer, cleaning, lexicon scoring, UTC time
* ``operators`` - DataFrame -> DataFrame transforms: change events, words, sentiment
* ``plans``     - the named queries, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs and replay-safe sinks
"""

__version__ = "0.1.0"
