"""Tokenizer and cleaning rules, on hand-made rows and generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.functions.text import clean_words, normalize_tokens, remove_stopwords, tokenize

STOP = ["the", "and", "der", "für"]
EDGE = set(".,;:!?*()\"'-")


def python_tokens(text):
    """The token rule written out plainly: split at ASCII white space, peel edge runs."""
    if text is None:
        return []
    out = []
    for piece in re.split(r"[ \t\n\x0b\f\r]+", text):
        if not piece:
            continue
        if all(c in EDGE for c in piece):
            out.append(piece)
            continue
        i = 0
        while piece[i] in EDGE:
            i += 1
        j = len(piece)
        while piece[j - 1] in EDGE:
            j -= 1
        if i:
            out.append(piece[:i])
        out.append(piece[i:j])
        if j < len(piece):
            out.append(piece[j:])
    return out


CASES = [
    ("The cat, and THE dog.", ["The", "cat", ",", "and", "THE", "dog", "."], ["cat", "dog"]),
    ('("Hello,world!")', ['("', "Hello,world", '!")'], ["helloworld"]),
    ("Größe für Bürger", ["Größe", "für", "Bürger"], ["gre", "brger"]),
    ("the%%% the", ["the%%%", "the"], ["the"]),
    ("U.S. COVID-19 don't", ["U.S", ".", "COVID-19", "don't"], ["us", "covid19", "dont"]),
    ("... !!! \U0001F600", ["...", "!!!", "\U0001F600"], []),
    ("a b\tc", ["a b", "c"], ["ab", "c"]),
    ("https://x.org/a?b=1", ["https://x.org/a?b=1"], ["httpsxorgab1"]),
    ("", [], []),
    (None, [], []),
    (" \t\r\n ", [], []),
    ("--a-b--", ["--", "a-b", "--"], ["ab"]),
]


def test_examples(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "text string")
    got = df.select(tokenize(F.col("text")).alias("t"), clean_words(F.col("text"), STOP).alias("f")).collect()
    for (text, tokens, features), row in zip(CASES, got):
        assert row.t == tokens, text
        assert row.f == features, text


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("b The a THE b the% Der",)], "text string")
    row = df.select(remove_stopwords(tokenize(F.col("text")), STOP).alias("c")).first()
    assert row.c == ["b", "a", "b", "the%"]


def test_untrimmed_stop_lines_match_nothing(spark):
    df = spark.createDataFrame([("the cat",)], "text string")
    row = df.select(remove_stopwords(tokenize(F.col("text")), ["the ", "cat\r", ""]).alias("c")).first()
    assert row.c == ["the", "cat"]


texts = st.text(
    alphabet=st.sampled_from(list("ab Z9.,;:!?*()\"'-\t\n\r\x0b\x0c äß€%/") + ["\U0001F600"]), max_size=40
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=200))
def test_tokens_match_plain_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    rows = df.select(
        "text", tokenize(F.col("text")).alias("t"), normalize_tokens(tokenize(F.col("text"))).alias("n")
    ).collect()
    for row in rows:
        assert row.t == python_tokens(row.text)
        assert all(re.fullmatch(r"[a-z0-9]+", w) for w in row.n)
        # Concatenating the tokens of the text gives the text without its ASCII white space.
        assert "".join(row.t) == re.sub(r"[ \t\n\x0b\f\r]", "", row.text or "")


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=200), st.integers(min_value=1, max_value=6))
def test_head_tokens_equal_the_first_tokens(spark, batch, n):
    from newslens.functions.text import head_tokens

    df = spark.createDataFrame([(t,) for t in batch], "text string")
    rows = df.select("text", head_tokens(F.col("text"), n).alias("h")).collect()
    for row in rows:
        assert row.h == python_tokens(row.text)[:n]
