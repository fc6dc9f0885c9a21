import os

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def data_01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def data_001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
