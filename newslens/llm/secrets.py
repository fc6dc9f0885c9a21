"""Find credentials in texts with a trigram index, so that few texts run through few expressions.

Each rule's regular expression is turned into a Boolean query over trigrams that every match
must contain. The index lists, for each of those trigrams, the documents that have it.
Intersecting the lists names the documents a rule can match in, and only there its expression
runs. A rule without such trigrams, like one for long hexadecimal numbers, runs on every text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from re import _constants as code
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.literals import literal_table
from newslens.plans.common import write_work_table
from newslens.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its first line on: header fields, then all up to the END line if only key characters stand
#: between, or else the long base64 runs and one shorter last line. Line breaks may be escaped, as in JSON. Possessive
#: repeats keep the expression engine from recursing once for each line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[\s>#*|\x22',;]|\\++[nr])++[A-Za-z]++-[A-Za-z]++:\x20[^\s\\]*+)*+"
    r"(?:[A-Za-z0-9+/=\s\\>#*|\x22',;]*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:[\s>#*|\x22',;]|\\++[nr])++[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:(?:\r|\\++r)?+(?:\n|\\++n)[\x20\t>#*|\x22']*+[A-Za-z0-9+/=]++(?![\x20\t\x22',;]*+[^\s\x22',;\\])"
    r"|(?<=[A-Za-z0-9+/=]{16})\x20++[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+)?+)"
)

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

_MOST_BRANCHES = 64
_REPEATS = {code.MAX_REPEAT, code.MIN_REPEAT, code.POSSESSIVE_REPEAT}


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches contains all trigrams of one set."""
    grams = {frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in _literals(parser.parse(pattern))}
    return [frozenset()] if frozenset() in grams else sorted(grams, key=sorted)


def _literals(items: parser.SubPattern) -> list[tuple[str, ...]]:
    """The ways to match, each as the literal strings it must contain in turn."""
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in items:
        if kind is code.LITERAL:
            ways = [(*way[:-1], way[-1] + chr(value).lower()) for way in ways]
            continue
        if kind is code.BRANCH:
            inner = [way for branch in value[1] for way in _literals(branch)]
        elif kind is code.SUBPATTERN:
            inner = _literals(value[3])
        elif kind is code.IN and all(k is code.LITERAL for k, _ in value):
            inner = [(chr(c).lower(),) for _, c in value]
        elif kind in _REPEATS and value[0] > 0:
            inner = [(*way, "") for way in _literals(value[2])]
        else:
            inner = [("", "")]
        if len(ways) * len(inner) > _MOST_BRANCHES:
            inner = [("", "")]
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, inner)]
    return ways


def _spans(rule: Rule) -> Column:
    """Start and end of each match, from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    size = lambda c: F.transform(c, lambda x: F.length(x))
    parts = F.arrays_zip(
        size(F.split("text", rule.pattern, -1)).alias("gap"),
        size(F.regexp_extract_all("text", pattern, F.lit(0))).alias("hit"),
        size(F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias("size"),
    )
    spans = F.aggregate(
        F.filter(parts, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,size:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["hit"]).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"), (done["at"] + x["gap"] + x["hit"]).alias("end"), x["size"].alias("size")
            ))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.filter(spans, lambda x: x["size"] >= rule.least)


def _labelled(place: int, kind: str) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end"), F.lit(kind).alias("kind"))


def rule_candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and the kinds whose trigram query the document meets, from an index over all documents."""
    queries = [(r.kind, i, g, len(q)) for r in rules for i, q in enumerate(trigram_query(r.pattern)) for g in sorted(q)]
    grams = F.array(*[F.lit(g) for g in sorted({q[2] for q in queries})])
    # One lower-case copy of each text serves all trigrams.
    present = F.flatten(F.transform(F.array(F.lower("text")), lambda text: F.filter(grams, lambda gram: F.contains(text, gram))))
    index = docs.select("doc_id", F.explode(present).alias("gram"))
    wanted = literal_table(
        docs.sparkSession, [{"kind": k, "branch": i, "gram": g, "needed": n} for k, i, g, n in queries],
        "kind: string, branch: int, gram: string, needed: int",
    )
    met = index.join(wanted, "gram").groupBy("doc_id", "kind", "branch", "needed").agg(F.count_distinct("gram").alias("met"))
    return met.where("met = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` with ``secrets``: an array of kind, start and end in code points.

    Matches of a rule are its leftmost ones that don't overlap; those of different rules may.
    They are ordered by start, then by the order of the rules. A null or empty text has none,
    and rows with equal or null ``doc_id`` are judged each on its own text. A column
    ``secrets`` that was there before is replaced.
    """
    indexed = write_work_table(docs.sparkSession, rule_candidates(docs, rules), "secret-candidates")
    indexed = indexed.select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    found = []
    for place, rule in enumerate(rules):
        full = trigram_query(rule.pattern) == [frozenset()]
        runs = F.col("text").rlike(rule.pattern)
        runs = runs if full else F.array_contains("_kinds", rule.kind) & runs
        found.append(F.coalesce(F.transform(F.when(runs, _spans(rule)), _labelled(place, rule.kind)), F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")))
    secrets = F.transform(F.array_sort(F.concat(*found)), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    docs = docs.drop("secrets")
    joined = docs.join(indexed, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    return joined.withColumn("secrets", secrets).select(*docs.columns, "secrets")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars`` follows, where there is such a column."""
    found = find_secrets(docs, rules)
    clean = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, x: F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(x["start"] < done["at"], done["text"])
            .otherwise(F.concat(done["text"], F.substring("text", done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))
            .alias("text"),
        ),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))),
    )
    has = F.size("secrets") > 0
    out = found.withColumn("text", F.when(has, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(has, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of the base kinds, their digest, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    told = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(told(of(*base)), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"),
    )
