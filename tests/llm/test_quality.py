"""The quality model: the pair identity, odd rows, and accuracy on labels it never saw."""

from itertools import combinations

import numpy as np
import pytest

from newslens.llm.quality import FEATURES, Machine, document_quality, fit_quality, score_quality
from newslens.sources.tables import read_table


def test_margin_sums_all_pairs():
    rng = np.random.default_rng(2)
    x, machine = rng.random((3, 6)), Machine(0.3, rng.random(6), rng.random((6, 4)))
    pairs = [sum(row[i] * row[j] * (machine.factors[i] @ machine.factors[j]) for i, j in combinations(range(6), 2)) for row in x]
    assert np.allclose(machine.margin(x), 0.3 + x @ machine.weights + pairs)


def test_accuracy_on_held_out_labels(spark, data_01):
    scored = document_quality(spark, data_01).join(read_table(spark, data_01, "labels"), "doc_id").toPandas()
    assert scored.score.between(0, 1).all()
    unseen = scored[scored.held_out]
    good, bad = unseen.score[unseen.quality == 1].to_numpy(), unseen.score[unseen.quality == 0].to_numpy()
    above = (good[:, None] > bad[None]).mean()
    print("area under the curve", above, "kept", (good >= 0.3).mean(), "rejected", (bad < 0.3).mean())
    assert above > 0.9


def test_odd_rows_get_a_score(table):
    docs = table([(1, None, None), (2, "", 0), (None, "text", None), (3, "a " * 90_000, -5), (3, "a", 1)], "doc_id long, text string, n_chars long")
    labels = table([(1, 1), (2, None), (9, 0)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_without_labels(table, rows):
    docs = table(rows, "doc_id long, text string")
    machine = fit_quality(docs, table([], "doc_id long, quality int"))
    assert machine.weights.shape == (FEATURES,)
    assert [r.score for r in score_quality(docs, machine).collect()] == [0.5] * len(rows)
