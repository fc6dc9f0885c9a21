"""Every stage keeps the columns of the documents, and its decisions take effect."""

import os

from corpus_pipeline import STAGES, run
from newslens.llm.decontaminate import find_contamination, is_contaminated
from newslens.llm.secrets import find_secrets
from newslens.sources.tables import read_table


def test_stages_pass_documents_on(spark, data_001):
    docs = read_table(spark, data_001, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_001).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * left < docs.count() <= left, name
        left = docs.count()
    assert not docs.where("text IS NULL").count()
    assert find_contamination(docs, read_table(spark, data_001, "benchmark")).where(is_contaminated()).count() == 0
    assert find_secrets(docs).where("size(secrets) > 0").count() == 0
    mixed = STAGES[-1][1](spark, docs, data_001)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_whole_run_on_odd_rows(spark):
    mixed = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert mixed.columns[-2:] == ["position", "epoch"] and mixed.count() > 0
