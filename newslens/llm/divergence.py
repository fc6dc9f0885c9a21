"""Compare the word use of all sources of a language, exactly.

Every source of a language is a sorted array of the ids of its terms, with their counts priced as shares of
all its terms. Pairs of sources are merged in tasks: the shorter array is looked up in the longer one, which
gives the terms that both use; the terms of only one of them, and those of neither, are priced from totals.
Each unordered pair is merged once and reported both ways.

Terms are dealt into blocks and sources into tiles, and a task merges two tiles over one block. So a task
holds a bounded part of both, however many terms a language has and however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.sequences import text_chunks
from newslens.session import work_root
from newslens.sources.tables import read_table

#: Terms are runs of ASCII letters and of all characters beyond ASCII. For each byte its lower case, or 0 between terms.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
#: Bytes of text whose terms are counted at once.
COUNTED_TOGETHER = 1 << 23
#: A term counts where at least so many documents of its language use it.
MIN_DOCUMENTS = 30
#: Added to each count, so that absent terms have a share too. Shares are in units of 1 / SCALE.
ADDED, SCALE = 5, 1_000_000_000
#: Terms that tell a source most from its language.
TOP_TERMS = 50
#: Bits of a term's number within its block, and sources in a tile.
BLOCK_BITS, TILE = 16, 32


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + SCALE * (count + ADDED) / (total + ADDED * terms) rounded down, in decimals that hold every product exactly."""
    upper = (count + F.lit(ADDED)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", upper, (total + F.lit(ADDED) * terms).cast("decimal(20,0)"))


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """The row and the term number of every occurrence, and the terms, for some rows after the other."""
    for row, data, at in text_chunks(column, COUNTED_TOGETHER):
        data = _TERM_BYTES[data]
        inside = np.concatenate(([False], data != 0))
        first = inside[1:] & ~inside[:-1]
        begins = at[:-1][at[:-1] < len(data)]
        first[begins] = inside[begins + 1]
        start = np.flatnonzero(first)
        # Without the bytes between terms, each term ends where the next begins.
        letters = data[inside[1:]]
        offsets = np.append(np.cumsum(inside[1:])[start] - 1, len(letters))
        terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        yield row + np.searchsorted(at, start, side="right") - 1, terms.indices.to_numpy().astype(np.int64), terms.dictionary


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts from lang, source and text."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"]).to_pylist()
        number = {key: i for i, key in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
        group = np.array([number[g["lang"], g["source"]] for g in groups], np.int64)
        langs, sources = (pa.array([key[i] for key in number], pa.string()) for i in (0, 1))
        for row, term, terms in _terms(batch.column(2)):
            if not len(row):
                continue
            in_doc, n = np.unique(row * len(terms) + term, return_counts=True)
            pair = group[in_doc // len(terms)] * len(terms) + in_doc % len(terms)
            pairs, place = np.unique(pair, return_inverse=True)
            of = pa.array(pairs // len(terms))
            yield pa.record_batch({
                "lang": langs.take(of), "source": sources.take(of), "term": terms.take(pa.array(pairs % len(terms))).cast(pa.large_string()).cast(pa.string()),
                "n": pa.array(np.bincount(place, n).astype(np.int64)), "docs": pa.array(np.bincount(place)),
            })


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it). Only partial sums are shuffled."""
    found = docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def merge_pair(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]) -> tuple[int, int]:
    """Sum of the differences over all terms that either source has, and the number of these terms.

    A source is its sorted term ids, their shares, and the share of a term that it doesn't have.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    at = np.searchsorted(b[0], a[0])
    both = at < len(b[0])
    both[both] = b[0][at[both]] == a[0][both]
    in_b = np.ones(len(b[0]), bool)
    in_b[at[both]] = False
    value = np.abs(a[1][both] - b[1][at[both]]).sum() + np.abs(a[1][~both] - b[2]).sum() + np.abs(b[1][in_b] - a[2]).sum()
    return int(value), len(a[0]) + len(b[0]) - int(both.sum())


def _merge_tiles(table: pa.Table) -> pa.Table:
    """All pairs of sources between two tiles, or within one, over one block of terms."""
    lang, one, two = table["lang"][0], table["one"][0].as_py(), table["two"][0].as_py()
    rows = sorted(zip(*(table[c].to_pylist() for c in ("tile", "source", "absent")), table["ids"], table["shares"], strict=True), key=lambda r: r[:2])
    held = [(tile, name, (ids.values.to_numpy(), shares.values.to_numpy(), absent)) for tile, name, absent, ids, shares in rows]
    first = [h for h in held if h[0] == one]
    found: list[tuple[str, str, int, int]] = []
    for i, (_, name, terms) in enumerate(first):
        for _, other, others in first[i + 1 :] if one == two else (h for h in held if h[0] == two):
            found.append((name, other, *merge_pair(terms, others)))
    names, others, values, used = zip(*found, strict=True) if found else ((), (), (), ())
    return pa.table({
        "lang": pa.array([lang.as_py()] * len(found), pa.string()), "source": pa.array(names, pa.string()), "item": pa.array(others, pa.string()),
        "value": pa.array(values, pa.int64()), "used": pa.array(used, pa.int64()),
    })


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far every source is from the others of its language, and which terms it uses more than its language does.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is another source and the value the sum
    of the differences of all kept terms' shares; in part ``term`` the item is a term and the value its share's excess
    over that of the language. Kept are the terms of at least ``min_documents`` documents of the language. Null texts,
    languages and sources count as empty ones, equal rows are separate documents, other columns are ignored, and an empty
    table gives an empty one. A source without kept terms is compared like any other.
    """
    work_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs).checkpoint()
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    # Written, so that every later read finds the same ids.
    kept = in_lang.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")).checkpoint()
    used = counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms", "lang_total"])
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    sources = sources.withColumns({"tile": F.floor(nth / TILE).cast("int"), "absent": absent}).checkpoint()
    priced = used.join(sources.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"])
    priced = priced.withColumn("share", share(F.col("n"), F.col("total"), F.col("terms"))).checkpoint()

    excess = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    return _ranked(terms).where(F.col("rank") <= top_terms).union(_ranked(_pairs(priced, sources)))


def _pairs(priced: DataFrame, sources: DataFrame) -> DataFrame:
    """Every source with every other of its language and their distance."""
    entries = F.array_sort(F.collect_list(F.struct("id", "share")))
    arrays = priced.groupBy("lang", "source", F.shiftright("id", BLOCK_BITS).alias("block")).agg(entries.alias("t"))
    arrays = arrays.select("lang", "source", "block", F.col("t.id").alias("ids"), F.col("t.share").alias("shares"))
    # Every source is in every block, also without terms there, and in one more, for languages without kept terms.
    blocks = arrays.select("lang", "block").union(sources.select("lang", F.lit(-1).cast("long"))).distinct()
    grid = sources.select("lang", "source", "tile", "absent").join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left")
    none = F.array().cast("array<long>")
    grid = grid.withColumns({"ids": F.coalesce("ids", none), "shares": F.coalesce("shares", none)})
    placed = grid.join(sources.groupBy("lang").agg(F.max("tile").alias("last")), "lang")
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), "last")))
    placed = placed.select("*", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("two"))
    merged = placed.groupBy("lang", "block", "one", "two").applyInArrow(_merge_tiles, "lang string, source string, item string, value long, used long")
    merged = merged.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("used").alias("used"))

    base = sources.select("lang", "source", "terms", "absent")
    other = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    # Terms that neither source has differ by the shares of absent terms.
    value = F.col("value") + (F.col("terms") - F.col("used")) * F.abs(F.col("absent") - F.col("other"))
    pairs = merged.join(base, ["lang", "source"]).join(other, ["lang", "item"]).select("lang", "source", "item", value.alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("p")
    return pairs.select("lang", both, "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of ``documents`` and the terms typical of each."""
    return source_divergence(read_table(spark, data_dir, "documents"))
