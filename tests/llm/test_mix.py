"""The mixture keeps to its weights at every point and loses no document."""

from collections import Counter
from fractions import Fraction

import pytest

from newslens.llm.mix import block_places, mix_sources, pfair_order, whole_weights


@pytest.mark.parametrize("weights", [
    {"a": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 0.61, "b": 0.3, "c": 0.05, "d": 0.04}, {str(i): 1 / (i + 1) for i in range(50)},
    {"a": 0.96, "b": 0.01, "c": 0.01, "d": 0.01, "e": 0.01}, {"a": 500} | {str(i): 1 for i in range(1000)},
])
def test_order_stays_within_one_block_of_the_given_weights(weights):
    total = sum(Fraction(str(w)) for w in weights.values())
    share = {k: Fraction(str(w)) / total for k, w in weights.items()}
    done = Counter()
    for position, source in enumerate(pfair_order(whole_weights(weights), 3000), 1):
        done[source] += 1
        if position % 37 == 0 or len(weights) <= 50:
            assert all(abs(done[k] - position * w) < 1 for k, w in share.items())


def test_many_small_sources_do_not_stretch_the_mixture():
    sizes = {"big": 1000} | {str(i): 2 for i in range(1000)}
    assert len(block_places(sizes, sizes)) == 3000


def test_every_document_is_used_and_weights_hold(table):
    rows = [(i, None if i % 9 == 0 else "big" if i % 3 else "small", i, None) for i in range(900)] + [(5, "big", 5, None)] * 2
    docs = table(rows, "doc_id long, source string, text long, epoch string")
    mixed = mix_sources(docs, {"big": 2, "small": 1, None: 1}, block=5).collect()
    assert Counter(r.doc_id for r in mixed if r.epoch == 0) == Counter(r[0] for r in rows)
    assert len({r.position for r in mixed}) == len(mixed)
    weight, done = {"big": 0.5, "small": 0.25, None: 0.25}, Counter()
    slots = sorted({(r.position // 5, r.source) for r in mixed}, key=lambda x: x[0])
    assert [s for s, _ in slots] == list(range(len(slots)))
    for n, (_, source) in enumerate(slots, 1):
        done[source] += 1
        assert all(abs(done[k] - w * n) < 1 for k, w in weight.items())


def test_default_weights_and_odd_tables(table):
    schema = "doc_id long, source string"
    assert mix_sources(table([], schema)).count() == 0
    assert [(r.position, r.epoch) for r in mix_sources(table([(None, None)], schema)).collect()] == [(0, 0)]
    with pytest.raises(ValueError, match="above 0"):
        mix_sources(table([(1, "a")], schema), {"a": 0})
