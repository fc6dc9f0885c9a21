"""Find documents that contain passages of a benchmark, by a prefix-filtered set join.

Every benchmark item is cut into windows of 13 words, and windows into shingles of three.
A document holds a window only if it holds all its shingles, so looking for the rarest one is
enough to find every candidate. Shingles are therefore ordered by how often the documents use
them, and only each window's rarest is joined. A candidate then has to pass by length and
position (the window must fit between the ends of the document) and word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.plans.common import write_work_table
from newslens.sources.tables import read_table

WINDOW = 13
SHINGLE = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spoken_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased; null has none."""
    # lower() would change letters beyond ASCII too, and is the faster way where there are none.
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Distinct windows: their words, number of words, shingle size, and the items that have them.

    An item with fewer words than a window is one window; one without words has none.
    """
    words = benchmark.select("item_id", spoken_words(F.col("text")).alias("words")).where("size(words) > 0")
    size = F.least(F.lit(window), F.size("words"))
    starts = words.withColumn("size", size).withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    windows = starts.select(F.slice("words", F.col("at"), F.col("size")).alias("window"), "size", "item_id")
    return (
        windows.groupBy("window", "size").agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("items"))
        .withColumn("grain", F.least(F.lit(shingle), "size"))
    )


def _shingles(df: DataFrame, words: str, grain: str, *keep: Column | str) -> DataFrame:
    """One row for each shingle of ``grain`` words: its hash, and its first word's place from 1.

    Fewer words than that have one row, without a hash.
    """
    last = F.greatest(F.size(words) - F.col(grain) + 1, F.lit(1))
    shingle = F.when(F.size(words) >= F.col(grain), F.xxhash64(F.slice(words, F.col("at"), F.col(grain))))
    return df.withColumn("at", F.explode(F.sequence(F.lit(1), last))).select(*keep, "at", shingle.alias("shingle"))


def _heard_words(places: str) -> Column:
    """The words of a document from its sorted ``places``, each with the words spoken there; null where no place tells."""

    def up_to_next(place: Column, i: Column) -> Column:
        spoken = F.split(place["spoken"], " ")
        length = F.coalesce(F.get(places, i + 1)["at"] - place["at"], F.size(spoken))
        return F.slice(F.concat(spoken, F.array_repeat(F.lit(None).cast("string"), length)), F.lit(1), length)

    return F.flatten(F.transform(places, up_to_next))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Where documents repeat windows of benchmark items.

    Returns for every row of ``docs``: doc_id, n_words, n_hit (words inside an occurrence of a
    window) and items, the sorted ids of the items found, as strings. A null or empty text has no
    words and no hits; an item without words matches nothing, and one without an id is listed as an
    empty string. Rows that share a ``doc_id`` are judged each on its own text. Other columns are ignored.
    """
    return _judged(docs, benchmark, window, shingle).drop("text_hash")


def _judged(docs: DataFrame, benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """What ``find_contamination`` returns, with a hash of each row's text."""
    spark = docs.sparkSession
    windows = write_work_table(spark, item_windows(benchmark, window, shingle), "benchmark-windows")
    known = _shingles(windows, "window", "grain", "window")
    used = write_work_table(spark, known.select("shingle").distinct(), "benchmark-shingles")
    grains = sorted(r.grain for r in windows.select("grain").distinct().collect()) or [shingle]  # at most SHINGLE of them

    # Texts are read once. What is kept of a document is its first place, with the number of words, and every place where
    # it has a shingle of the benchmark. A window is made of such shingles only, so it can be compared with the words there.
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), spoken_words(F.col("text")).alias("words"))
    n_words = F.when((F.col("at") == 1) & (F.col("grain") == grains[0]), F.size("words")).alias("n_words")
    spoken = F.array_join(F.slice("words", F.col("at"), F.lit(shingle)), " ").alias("spoken")
    places = _shingles(words.withColumn("grain", F.explode(F.lit(grains))), "words", "grain", "doc_id", "text_hash", n_words, spoken)
    places = places.join(used.withColumn("known", F.lit(True)), "shingle", "left").where("known or n_words is not null")
    places = write_work_table(spark, places, "shingle-places").withColumn("row", F.struct("doc_id", "text_hash"))

    uses = places.where("known").groupBy("shingle").count()
    ranked = known.join(uses, "shingle", "left").withColumn("rank", F.struct(F.coalesce("count", F.lit(0)), "shingle", "at"))
    rarest = ranked.groupBy("window").agg(F.min("rank").alias("rank")).select("window", "rank.shingle", F.col("rank.at").alias("offset"))
    candidates = (
        places.where("known").join(rarest, "shingle").where("at >= offset")
        .select("row", (F.col("at") - F.col("offset") + 1).alias("at"), "window")
        .join(windows.select("window", "items"), "window")
    )
    by_row = candidates.groupBy("row").agg(F.collect_set(F.struct("at", "window", "items")).alias("candidates"))
    heard = places.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("at", "spoken"))).alias("places"))
    found = by_row.join(heard, "row").select("row", "candidates", _heard_words("places").alias("words")).select("row", F.filter(
        "candidates",
        lambda c: (c["at"] + F.size(c["window"]) - 1 <= F.size("words")) & (F.slice("words", c["at"], F.size(c["window"])) == c["window"]),
    ).alias("found"))

    found = places.where("n_words is not null").select("row", F.col("n_words").cast("long").alias("n_words")).join(found, "row", "left")
    none = F.array()
    hit = F.array_distinct(F.flatten(F.transform("found", lambda c: F.sequence(c["at"], c["at"] + F.size(c["window"]) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["items"]))))
    return found.select(
        "row.doc_id", "n_words", F.size(F.coalesce(hit, none.cast("array<int>"))).cast("long").alias("n_hit"),
        F.coalesce(items, none.cast("array<string>")).alias("items"), "row.text_hash",
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words repeat a benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones. Rows with equal or null ``doc_id`` are judged each on its own text."""
    found = _judged(docs, benchmark, WINDOW, SHINGLE).where(is_contaminated()).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    found = write_work_table(docs.sparkSession, found, "contaminated")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats items of the benchmark, and which."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
