"""Weights of the stand-in linear sentiment model.

A lexicon row gives, for one language, a term (matched exactly, case included)
and integer weights for the classes positive, negative and neutral. The
lexicon is a model: it is loaded once, bounded in size, and compiled into a
literal lookup map inside the plan so scoring needs no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lexicon:
    lang: str
    weights: dict[str, tuple[int, int, int]]  # term -> (positive, negative, neutral)


def load_lexicons(entries: DataFrame, langs: tuple[str, ...]) -> dict[str, Lexicon]:
    """The lexicons of ``langs``, read in one pass. A lexicon is a fixed word list that every task holds."""
    rows = entries.where(F.col("lang").isin(*langs)).select("lang", "term", "positive", "negative", "neutral").collect()
    weights: dict[str, dict[str, tuple[int, int, int]]] = {lang: {} for lang in langs}
    for row in rows:
        if row.term in weights[row.lang]:
            raise ValueError(f"term {row.term!r} appears twice in the {row.lang!r} lexicon")
        weights[row.lang][row.term] = (int(row.positive), int(row.negative), int(row.neutral))
    return {lang: Lexicon(lang=lang, weights=w) for lang, w in weights.items()}
