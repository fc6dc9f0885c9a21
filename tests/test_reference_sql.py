"""Every query that has reference SQL gives the same rows as DuckDB running it."""

import os

import pytest

from newslens.plans.oracles import available, reference_sql
from tests.catalog import QUERIES
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

NAMES = sorted(set(QUERIES) & set(available()))
SCALES = os.environ.get("NEWSLENS_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of_spark(QUERIES[name](spark, data_dir))
    want = rows_of_duck(duck(data_dir), reference_sql(name))
    assert_same(got, want)
