"""Name the language of a text from its groups of three letters.

Every language has a profile: how often each group occurs in texts known to be in it. A text is in the language
whose profile makes its groups likeliest, counted over the whole text, so in a mixed text the larger part decides.
Case, digits, punctuation and spacing don't matter.

Profiles can be learned from the very table that is to be judged. Its texts are then dealt into two halves by their content, and
each half is judged by profiles learned from the other, so no text's own label plays a part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANGUAGES = ("de", "en", "es", "fr")
#: Groups are counted in so many slots, chosen by a hash.
SLOTS = 1 << 16
#: Bytes of text that are counted or judged at once: every byte needs some fifty more while it is worked on.
TOGETHER = 1 << 20


def letters(text: Column) -> Column:
    """The lower-cased words of a text with one space around each; null without a letter."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" ")))


def half_of(words: Column) -> Column:
    return F.pmod(F.xxhash64(words), F.lit(2)).cast("int")


def slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all groups of three bytes, and where each text's begin; groups across two texts lie in the slot 0."""
    column = column.fill_null("").cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]].astype(np.uint32)
    at = at - at[0]
    group = np.zeros(len(data), np.uint32)
    group[:-2] = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> 16
    for last in (1, 2):
        ends = at[1:] - last
        group[ends[ends >= at[:-1]]] = 0
    return group, at


def pieces(column: pa.Array) -> Iterator[slice]:
    """Successive rows with about ``TOGETHER`` bytes of text; a longer text has a piece of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + TOGETHER, side="right")), start + 1)
        yield slice(start, end)
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slot counts for each half and language of a batch, from half, lang and words."""
    for batch in (whole[some] for whole in batches for some in pieces(whole.column(2))):
        group, at = slots(batch.column(2))
        owner = np.repeat(batch.column(0).to_numpy() * len(LANGUAGES) + batch.column(1).to_numpy(), np.diff(at))
        place, n = np.unique(owner.astype(np.int64) * SLOTS + group, return_counts=True)
        yield pa.record_batch({"place": pa.array(place), "n": pa.array(n)})


class LanguageProfiles:
    """Log shares of the slots for both halves and all languages."""

    def __init__(self, counts: np.ndarray, languages: Sequence[str] = LANGUAGES):
        self.languages = list(languages)
        counts = counts.copy()
        counts[:, :, 0] = 0
        shares = (counts + 0.5) / (counts.sum(axis=2, keepdims=True) + 0.5 * SLOTS)
        self.weights = np.log(shares).astype(np.float32)
        self.weights[:, :, 0] = 0

    @classmethod
    def learn(cls, docs: DataFrame, text: str = "text", lang: str = "lang") -> "LanguageProfiles":
        """Count the groups of all texts that are labelled with a known language. What is gathered has a fixed size."""
        number = F.array_position(F.array(*map(F.lit, LANGUAGES)), F.col(lang)).cast("int") - 1
        known = docs.where(F.col(lang).isin(*LANGUAGES)).select(letters(F.col(text)).alias("words"), number.alias("lang")).where("words is not null")
        counted = known.select(half_of(F.col("words")).alias("half"), "lang", "words").mapInArrow(_count, "place long, n long")
        found = counted.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(2 * len(LANGUAGES) * SLOTS)
        counts[found["place"].to_numpy()] = found["n"].to_numpy()
        return cls(counts.reshape(2, len(LANGUAGES), SLOTS))

    def language(self, text: Column) -> Column:
        """The language of each text, by the profiles of the half that the text isn't in; null for text without a letter."""
        weights, names = self.weights, self.languages

        def judged(words: pa.Array, half: pa.Array) -> pa.Array:
            group, at = slots(words)
            held = np.flatnonzero(np.diff(at))
            best = np.zeros(len(words), np.int64)
            if len(held):
                other = np.repeat(1 - half.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(at))
                scores = [np.add.reduceat(weights[other, i, group].astype(np.float64), at[:-1][held]) for i in range(len(names))]
                best[held] = np.argmax(scores, axis=0)
            return pa.array(names).take(pa.array(best, mask=np.diff(at) == 0))

        @F.arrow_udf("string")
        def likeliest(words: pa.Array, half: pa.Array) -> pa.Array:
            return pa.concat_arrays([pa.array([], pa.string()), *(judged(words[some], half[some]) for some in pieces(words))])

        words = letters(text)
        return likeliest(words, half_of(words))
