"""Word counts with Spark's bundled English and German stop words."""

from newslens.plans.words import most_common_words
from newslens.sources.stopwords import default_stopwords
from newslens.sources.tables import read_table

# The expected top 20 of the sf0.01 documents table with Spark's English and German stop-word lists.
EXPECTED = [
    ("de", 6111), ("la", 3675), ("en", 2984), ("que", 2065), ("le", 1935), ("re", 1400), ("ou", 1261),
    ("et", 1209), ("th", 972), ("les", 954), ("un", 928), ("tion", 904), ("el", 842), ("nd", 834),
    ("ha", 831), ("ch", 829), ("st", 814), ("rewh", 763), ("ai", 731), ("orre", 695),
]


def test_default_stopwords_are_spark_lists(spark):
    words = default_stopwords()
    assert len(words) == 406 and "the" in words and "und" in words


def test_documents_top_words_with_default_stopwords(spark, sf001):
    got = most_common_words(read_table(spark, sf001, "documents"), default_stopwords()).collect()
    assert [(r.word, r["count"]) for r in got] == EXPECTED
