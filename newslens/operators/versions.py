"""Every version of every document with the time it was valid."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.text import tokenize
from newslens.functions.time import utc_day_number

_DAY = "__day"
#: Versions of a document that are compared in one group, which bounds the texts held together.
RUN = 32
#: Texts whose tokens are counted together, which bounds the memory that takes.
COMPARED_TOGETHER = 500


def version_history(events: DataFrame) -> DataFrame:
    """Number the versions of each document and give the time each stopped being valid.

    ``events`` holds distinct versions and deletes: ``feed, document_key, event_id, cluster_time,
    deleted`` and any other columns, which pass through. Deletes end a version and have no row.

    Events are ordered within a document's day, and days within a document. A document that changes
    all the time is thus spread over as many groups as it has days.
    """
    keys = ["feed", "document_key"]
    dated = events.withColumn(_DAY, utc_day_number("cluster_time"))
    kept = F.when(~F.col("deleted"), 1).otherwise(0)
    in_day = Window.partitionBy(*keys, _DAY).orderBy("cluster_time", "event_id")
    of_days = Window.partitionBy(*keys).orderBy(_DAY)
    days = (
        dated.groupBy(*keys, _DAY)
        .agg(F.sum(kept).alias("kept"), F.min("cluster_time").alias("first"))
        .select(
            *keys, _DAY,
            F.coalesce(F.sum("kept").over(of_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lead("first").over(of_days).alias("next_day"),
        )
    )
    placed = dated.withColumn("nth", F.sum(kept).over(in_day.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next_in_day", F.lead("cluster_time").over(in_day)
    )
    others = [c for c in events.columns if c not in (*keys, "event_id", "cluster_time", "deleted")]
    return placed.where(~F.col("deleted")).join(days, [*keys, _DAY]).select(
        *keys,
        (F.col("before") + F.col("nth")).alias("version"),
        "event_id",
        F.col("cluster_time").alias("valid_from"),
        F.coalesce("next_in_day", "next_day").alias("valid_to"),
        *others,
    )


@F.arrow_udf(T.ArrayType(T.StringType()))
def more_often(tokens: pa.Array, others: pa.Array) -> pa.Array:
    """Tokens that the first text has more often than the second, as many times as it has more, in code-point order."""
    starts = range(0, len(tokens), COMPARED_TOGETHER)
    return pa.concat_arrays([_more_often(tokens.slice(i, COMPARED_TOGETHER), others.slice(i, COMPARED_TOGETHER)) for i in starts])


def _more_often(tokens: pa.ListArray, others: pa.ListArray) -> pa.ListArray:
    """All texts at once: every token counts 1 for its text in ``tokens`` and -1 in ``others``."""
    uses = pa.concat_tables(
        pa.table({"text": pc.list_parent_indices(side), "token": side.flatten(), "use": np.full(len(side.flatten()), use)})
        for side, use in ((tokens, 1), (others, -1))
    )
    more = uses.group_by(["text", "token"], use_threads=False).aggregate([("use", "sum")]).filter(pc.field("use_sum") > 0)
    more = more.sort_by([("text", "ascending"), ("token", "ascending")])
    more = more.take(np.repeat(np.arange(len(more)), more["use_sum"].to_numpy())).combine_chunks()
    ends = np.searchsorted(more["text"].to_numpy(), np.arange(len(tokens) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(more["token"].chunks))


def edits(versions: DataFrame) -> DataFrame:
    """Every version from the second on, with the tokens ``added`` and ``removed`` since the one before and ``title_changed``.

    ``versions`` is a ``version_history`` with ``text`` and ``title``. Moved words and changed white space are no edit.
    Each version stands beside its forerunner in a run of neighbouring ones, so the many versions of a live thread
    spread over all tasks. The last of a run also opens the next one, as forerunner only.
    """
    version = F.col("version")
    runs = F.array_distinct(F.array(F.floor(version / RUN), F.floor((version + 1) / RUN)))
    in_run = Window.partitionBy("feed", "document_key", "_run").orderBy("version")
    # A first version that is still valid has none to be compared with.
    compared = versions.where((version > 1) | F.col("valid_to").isNotNull()).withColumn("_run", F.explode(runs))
    before = {"_version": "version", "_text": "text", "_title": "title"}
    pairs = compared.withColumns({name: F.lag(c).over(in_run) for name, c in before.items()}).where(F.col("_version") == version - 1)
    # Equal texts need no comparison.
    same = F.col("text").eqNullSafe(F.col("_text"))
    new, old = (tokenize(F.when(~same, F.col(text))) for text in ("text", "_text"))
    pairs = pairs.withColumns({"_new": new, "_old": old, "title_changed": ~F.col("title").eqNullSafe(F.col("_title"))})
    return pairs.withColumns({"added": more_often("_new", "_old"), "removed": more_often("_old", "_new")}).drop("_new", "_old", "_run", *before)


def live_at_day_ends(versions: DataFrame, last_day: int, groups: list[str]) -> DataFrame:
    """How many versions of each group were valid at the end of each UTC day up to ``last_day``.

    A version counts from the day it began up to the day before it ended. Only the days on which a
    group's number changes are summed up; the days between repeat it.
    """
    begun = versions.select(*groups, utc_day_number("valid_from").alias("day"), F.lit(1).alias("change"))
    ended = versions.where(F.col("valid_to").isNotNull()).select(*groups, utc_day_number("valid_to").alias("day"), F.lit(-1).alias("change"))
    changes = begun.unionByName(ended).groupBy(*groups, "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy(*groups).orderBy("day")
    levels = changes.select(
        *groups, "day",
        F.sum("change").over(by_day).alias("documents"),
        F.coalesce(F.lead("day").over(by_day) - 1, F.lit(last_day)).alias("until"),
    )
    days = levels.where(F.col("documents") > 0).select(*groups, F.explode(F.sequence("day", "until")).alias("day"), "documents")
    return days.select(*groups, F.date_from_unix_date("day").alias("day"), "documents")
