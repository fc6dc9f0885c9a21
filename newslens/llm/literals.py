"""Small tables that a caller states in code."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """The rows as a DataFrame that is part of the plan, so Spark knows it is small."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")))
