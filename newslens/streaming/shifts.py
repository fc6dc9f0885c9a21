"""Report lasting turns of a series as a stream, each once.

A series is watched by two running sums: how far its values lie above their mean so far, and how far
below, less a drift that is let pass. When one of them exceeds a limit, the level has turned. The turn is
reported and the series starts anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


@dataclass
class Span:
    """A series since its last turn."""

    count: int = 0
    total: float = 0.0
    rise: float = 0.0
    fall: float = 0.0

    def turned(self, x: float, drift: float, limit: float, least: int) -> str | None:
        """Take the next value; ``up`` or ``down`` if the level has turned with it."""
        self.count += 1
        self.total += x
        mean = self.total / self.count
        self.rise = max(0.0, self.rise + x - mean - drift)
        self.fall = max(0.0, self.fall + mean - x - drift)
        if self.count < least or max(self.rise, self.fall) <= limit:
            return None
        return "up" if self.rise > limit else "down"


def level_shifts(values: DataFrame, drift: float = 0.1, limit: float = 10.0, least: int = 30) -> DataFrame:
    """One row for each turn of a series in the stream ``feed, category, event_id, received_at, x``.

    A series is a feed and category, in order of arrival; within a micro-batch its rows are put in order by ``received_at``
    and ``event_id``. Returns ``feed, category, event_id, received_at`` of the row that completed the turn, its ``direction``,
    and the number of ``documents`` and their ``mean_tone`` since the turn before. Only four numbers are kept for a series.
    """
    def watch(key: tuple[str, str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        span = Span(*state.get) if state.exists else Span()
        rows = pd.concat(list(parts)).sort_values(["received_at", "event_id"])
        found = []
        for event_id, received_at, x in zip(rows["event_id"], rows["received_at"], rows["x"], strict=True):
            direction = span.turned(x, drift, limit, least)
            if direction:
                found.append((*key, event_id, received_at, direction, span.count, span.total / span.count))
                span = Span()
        state.update((span.count, span.total, span.rise, span.fall))
        if found:
            yield pd.DataFrame(found, columns=["feed", "category", "event_id", "received_at", "direction", "documents", "mean_tone"])

    return values.groupBy("feed", "category").applyInPandasWithState(
        watch, "feed string, category string, event_id bigint, received_at timestamp, direction string, documents bigint, mean_tone double",
        "count bigint, total double, rise double, fall double", "append", GroupStateTimeout.NoTimeout,
    )
