"""Word counts and text cleaning over a batch collection.

The most-common-words job: read a collection, tokenize every text, drop stop
words (ignoring case), normalise to ASCII letters and digits, count word
occurrences and keep the top 20. The other queries expose each stage
(tokens, stop-word removal, normalisation, the cleaned corpus, the full
frequency table) and variants (Unicode normalisation, bigrams, TF-IDF).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import (
    ASCII_KEEP,
    UNICODE_KEEP,
    clean_words,
    is_blank,
    is_stopword,
    normalize_token,
    normalize_tokens,
    remove_stopwords,
    tokenize,
)
from newslens.operators.words import (
    bigrams,
    explode_clean_words,
    explode_tokens,
    ranked,
    top_k,
    top_words,
    word_counts,
)
from newslens.plans.common import stopwords, write_work_table
from newslens.session import work_root
from newslens.sources.stopwords import stopword_list as stopword_list_of
from newslens.sources.tables import read_archive, read_table, spread


def most_common_words(texts: DataFrame, stop: list[str], k: int = 20, text: str = "text", keep_chars: str = ASCII_KEEP) -> DataFrame:
    """The ``k`` most frequent cleaned words of a text column, ties by word."""
    words = explode_clean_words(texts.select(text), stop, text=text, keep_chars=keep_chars)
    return top_words(word_counts(words), k)


def archive_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent cleaned words in the archive's texts."""
    return most_common_words(read_archive(spark, data_dir), stopwords(spark, data_dir))


def documents_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count job on the multilingual ``documents`` table."""
    return most_common_words(spread(read_table(spark, data_dir, "documents")), stopwords(spark, data_dir))


def top_words_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 archive words with a normalisation that keeps all letters and decimal digits."""
    return most_common_words(
        read_archive(spark, data_dir), stopwords(spark, data_dir), keep_chars=UNICODE_KEEP
    )


def tokenize_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every archive text, in order."""
    return read_archive(spark, data_dir).select("doc_oid", tokenize(F.col("text")).alias("tokens"))


def remove_stopwords_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every archive text without stop words, order and repeats kept."""
    stop = stopwords(spark, data_dir)
    return read_archive(spark, data_dir).select(
        "doc_oid", remove_stopwords(tokenize(F.col("text")), stop).alias("cleaned")
    )


def normalize_archive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token normalised to lower-case ASCII letters and digits, empty ones dropped."""
    return read_archive(spark, data_dir).select(
        "doc_oid", normalize_tokens(tokenize(F.col("text"))).alias("normalized")
    )


def cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_oid, features``: the cleaned word array of every archive article."""
    stop = stopwords(spark, data_dir)
    return read_archive(spark, data_dir).select("doc_oid", clean_words(F.col("text"), stop).alias("features"))


def clean_archive_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned corpus as a table and return it."""
    return write_work_table(spark, cleaned_corpus(spark, data_dir), "clean_archive_corpus")


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words as matched, with the number of lines giving each."""
    return stopword_list_of(read_table(spark, data_dir, "stopword_lines"))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned archive word with its occurrences and the number of rows using it."""
    # A row is a document, so its distinct words are found within the row and one shuffle by word is enough.
    uses = F.transform("features", lambda w: F.struct(w.alias("word"), F.lit(1).alias("use"), F.lit(0).alias("document")))
    documents = F.transform(F.array_distinct("features"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("use"), F.lit(1).alias("document")))
    words = cleaned_corpus(spark, data_dir).select(F.explode(F.concat(uses, documents)).alias("w")).select("w.*")
    return words.groupBy("word").agg(F.sum("use").alias("count"), F.sum("document").alias("documents"))


def archive_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full frequency table and return it."""
    return write_work_table(spark, word_frequencies(spark, data_dir), "archive_word_frequencies")


def normalization_loss_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 commonest non-ASCII-letter tokens and what ASCII normalisation makes of them."""
    stop = stopwords(spark, data_dir)
    tokens = explode_tokens(read_archive(spark, data_dir))
    damaged = tokens.where(~is_stopword(F.col("token"), stop)).where(
        F.col("token").rlike(r"[\p{L}&&[^A-Za-z]]")
    )
    keyed = damaged.select(
        F.regexp_replace(F.lower(F.col("token")), r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$", "").alias("token")
    )
    counts = keyed.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    top = top_k(counts, 20, [F.col("count").desc(), F.col("token").asc()])
    return top.select("token", normalize_token(F.col("token")).alias("normalized"), "count")


def exact_duplicate_texts_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts stored under two or more ids, with all their ids.

    A first pass groups only a 64-bit hash and the length of every text, a
    narrow shuffle, to find candidate groups held by two or more rows. Only
    rows in a candidate group are then grouped by their exact text, so the
    texts of the (usually many) unique articles are never grouped.
    """
    archive = read_archive(spark, data_dir).select("doc_oid", "text").where(~is_blank(F.col("text")))
    keyed = archive.withColumn("h", F.xxhash64("text")).withColumn("n", F.length("text"))
    candidates = keyed.groupBy("h", "n").count().where(F.col("count") >= 2).select("h", "n")
    repeated = keyed.join(candidates, ["h", "n"], "left_semi")
    groups = repeated.groupBy("text").agg(
        F.min("doc_oid").alias("first_oid"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("doc_oid")).alias("doc_oids"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_oid", "copies", F.length("text").cast("long").alias("chars"), "doc_oids"
    )


def top_bigrams_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 commonest pairs of neighbouring cleaned words (pairs never cross rows)."""
    stop = stopwords(spark, data_dir)
    words = read_archive(spark, data_dir).select(clean_words(F.col("text"), stop).alias("w"))
    pairs = words.select(F.explode(bigrams(F.col("w"))).alias("b")).select("b.first", "b.second")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, 20, [F.col("count").desc(), F.col("first").asc(), F.col("second").asc()])


def tfidf_keywords_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest TF-IDF words of every archive article with words."""
    words = explode_clean_words(read_archive(spark, data_dir), stopwords(spark, data_dir), keep=["doc_oid"])
    # Term frequencies are written once to the checkpoint folder: the document count
    # and the scores both read them instead of cleaning the text twice.
    work_root(spark)
    tf = words.groupBy("doc_oid", "word").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select("doc_oid").distinct().count()
    scored = tf.join(df, "word").select(
        "doc_oid", "word", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("tfidf")
    )
    top = ranked(scored, [F.col("tfidf").desc(), F.col("word").asc()], 5, ["doc_oid"])
    return top.select("doc_oid", "rank", "word", "tfidf")
