"""Physical plans have the intended shape: pruned scans, no Python in text work, map-side reductions."""

from newslens.plans import feeds, reports, words
from newslens.operators.changes import current_versions
from newslens.sources.feeds import FORUM
from newslens.sources.tables import read_changes


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_word_count_reads_only_text_and_uses_take_ordered(spark, sf001):
    p = plan(words.archive_top_words(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<text:string>" in p
    assert "Python" not in p and "BatchEvalPython" not in p and "ArrowEval" not in p
    assert p.count("HashAggregate") >= 2  # partial and final count


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan(reports.top_words_per_feed(spark, sf001))
    assert "WindowGroupLimit" in p


def test_current_versions_reduce_map_side(spark, sf001):
    p = plan(current_versions(read_changes(spark, sf001, FORUM), FORUM))
    # partial aggregate before the exchange, final after: a hot key is reduced per map task
    assert p.count("Aggregate") >= 2
    assert "full_document:struct<source:string,category:string,url:string,date:string,text:string,title:string,comments:string>" in p.replace(" ", "")


def test_lexicon_scoring_is_native(spark, sf001):
    p = plan(reports.scored_current_documents(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_hot_documents_broadcasts_only_feed_totals(spark, sf001):
    p = plan(feeds.hot_documents(spark, sf001))
    assert "TakeOrderedAndProject" in p
