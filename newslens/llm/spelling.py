"""Group words with their misspellings, without comparing all words with all.

Two words that differ by one letter have letter multisets that differ in at most two places. Seen as binary
vectors, they have a Hamming distance of at most two: one where a letter was added or lost, two where one was replaced.
The letters are dealt into ``PARTS`` parts. Whatever one letter changes lies in one of them, and a replaced letter
touches two. So the words agree on the letters of all other parts, and for every choice of parts left out a word gets one
signature: its sorted letters without those parts. Words are joined on equal signatures and equal lengths, and the
pairs found are checked by their exact edit distance.

Texts are only read to count words. All else works on the distinct words, with built-in functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import work_root
from newslens.sources.tables import read_table

RUN = "[A-Za-zÀ-ÿ]+"
#: All characters of a lower-cased run.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
#: A word has at least so many letters and occurs at least so often.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A form is at least so many times as frequent as the word it stands for.
RATIO = 2
#: Parts of the alphabet. More parts give more signatures for a word, and fewer pairs to check.
PARTS = 6
#: One in so many occurrences loses a letter, chosen by a hash of document and word.
LOSS = 97


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased and all else unchanged. ``lower`` does just that, and fast, where all characters are ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def letter_parts(parts: int = PARTS) -> list[str]:
    """The letters of each part."""
    return [LETTERS[i::parts] for i in range(parts)]


def with_lost_letters(doc_id: Column, run: Column, one_in: int = LOSS) -> Column:
    """``run`` without one of its letters where ``one_in`` divides the hash of document and run, else unchanged."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    at = (h % F.char_length(run)).cast("int")
    return F.when(h % one_in == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.char_length(run)))).otherwise(run)


def word_counts(docs: DataFrame, one_in: int = LOSS) -> DataFrame:
    """word and n (occurrences) of all words that are long and frequent enough."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    words = runs.select("doc_id", lower_ascii(F.col("run")).alias("run")).select(with_lost_letters(F.col("doc_id"), F.col("run"), one_in).alias("word"))
    words = words.where(F.char_length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def signatures(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """word, longer and signature: one row for each way in which another word may share its letters.

    ``longer`` is true in signatures that only meet shorter words, false in those that only meet longer ones, and null in
    those for words of the same length.
    """
    letters = letter_parts(parts)
    ordered = words.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("sorted"), F.char_length("word").alias("length"))

    def without(left_out: tuple[int, ...], length: Column, longer: Column) -> Column:
        kept = F.translate("sorted", "".join(letters[i] for i in left_out), "")
        where = F.concat(length.cast("string"), F.lit(":" + ",".join(map(str, left_out)) + ":"), kept)
        return F.struct(longer.alias("longer"), F.xxhash64(where).alias("signature"))

    length = F.col("length")
    same = [without(pair, length, F.lit(None).cast("boolean")) for pair in combinations(range(parts), 2)]
    changed = [without((i,), length + up, F.lit(not up)) for i in range(parts) for up in (0, 1)]
    return ordered.select("word", F.explode(F.array(*same, *changed)).alias("s")).select("word", "s.*")


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """word and near: all pairs of ``words`` with one letter inserted, deleted or replaced, each pair both ways."""
    a, b = signatures(words, parts).alias("a"), signatures(words, parts).alias("b")
    same = F.col("a.longer").isNull() & F.col("b.longer").isNull() & (F.col("a.word") < F.col("b.word"))
    changed = F.col("a.longer") & ~F.col("b.longer")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = a.join(b, F.col("a.signature") == F.col("b.signature")).where((same | changed) & one_edit)
    pairs = pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct()
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")
    return pairs.select(both).select("p.word", "p.near")


def roots(forms: DataFrame) -> DataFrame:
    """word and root, from word and form: the last word that forms lead to.

    Each round doubles the steps taken, so the longest chain takes a logarithm of its length in rounds.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        then = steps.select(F.col("word").alias("root"), F.col("root").alias("then"))
        ahead = steps.join(then, "root", "left").select("word", F.coalesce("then", "root").alias("root"), F.col("then").isNotNull().alias("moved")).checkpoint()
        steps = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, one_in: int = LOSS, parts: int = PARTS) -> DataFrame:
    """Every frequent word of the texts with the more frequent word that it is probably a variant of.

    Returns word, form, root, n, n_near and form_n. The form is the most frequent word within one letter, the first in code-point order among
    equals, if it occurs at least ``RATIO`` times as often; root is where forms lead in the end, or the word itself. Null texts have no words,
    a null ``doc_id`` counts as an empty one, equal rows are separate documents, other columns are ignored, and an empty table gives an empty one.
    """
    work_root(docs.sparkSession)
    words = word_counts(docs.select("doc_id", "text"), one_in).checkpoint()
    near = near_words(words, parts).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near_n")).alias("form_n"),
    ).checkpoint()
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of ``documents`` with their variants."""
    return spelling_variants(read_table(spark, data_dir, "documents"))
