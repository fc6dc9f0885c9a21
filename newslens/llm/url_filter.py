"""Judge urls by many pattern rules while running few of them.

Every rule is indexed by one literal token of its text, the one that the fewest urls contain.
The tokens of a url fetch the rules it could match, and only those run their expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.literals import literal_table
from newslens.sources.tables import read_table

#: A rule names a host and the beginning of a path, and holds for all subdomains.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: With ``*`` a rule holds wherever its text stands in host and path. These are parts of sites
#: without prose of their own, and trades whose pages are mostly advertising.
PATTERN_RULES = {
    f"*{text}": "block"
    for text in (
        "/login/*", "/signin/*", "/signup/*", "/register/*", "/cart/*", "/checkout/*", "/basket/*", "/wp-admin/*", "/cgi-bin/*",
        "/search/*", "/tag/*", "/tags/*", "/ads/*", "/banner/*", ".doubleclick.*", ".adserver.*", ".tracker.*",
        "casino*", "poker*", "porn*", "escort*", "viagra*",
    )
}

_TOKEN = "[a-z0-9]+"
#: Stands once among the tokens of every row, to count rows; no rule has it.
_ROW = "."


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z only)."""
    host = F.regexp_extract(_site(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_site(url), "^[^/?#]*([^?#]*)", 1)


def _site(url: Column) -> Column:
    found = F.instr(url, "://")
    return F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")


def _expression(rule: Column) -> Column:
    """The rule as a regular expression over host and path."""
    text = F.concat(F.lit(r"\Q"), F.replace(rule, F.lit("*"), F.lit(r"\E.*\Q")), F.lit(r"\E"))
    return F.concat(F.when(rule.startswith("*"), "(?s)^").otherwise(r"(?s)^(?:[^/]*\.)?"), text)


def _rule_tokens(rule: Column) -> Column:
    """Tokens that stand whole in every url the rule matches; an empty one if there are none."""
    tokens = F.regexp_extract_all(F.lower(rule), F.lit(rf"(?<![a-z0-9*])({_TOKEN})(?=[^a-z0-9*])"), F.lit(1))
    return F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, fitting rule and verdict for the ``url`` of every row of ``pages``.

    ``rules`` has ``rule`` and ``verdict``. A rule like ``example.com/de/`` holds for that host
    and all subdomains where the path begins with ``/de/``; the longest one that fits decides
    and is returned in ``rule``. Where none fits, rules that begin with ``*`` decide, again the
    longest first, and without any the verdict is ``allow``. Of equally long rules the last in
    alphabetical order decides. A url that is null or has no ``://`` has an empty host and path.
    Every row of ``pages`` gives one row, also where rows are equal; other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    site = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.array(F.lit(""), F.lit(_ROW)), F.regexp_extract_all(F.lower(site), F.lit(_TOKEN), F.lit(0))))
    tokens = urls.withColumn("token", F.explode(tokens))

    rule_tokens = rules.select("rule", F.explode(_rule_tokens(F.col("rule"))).alias("token"))
    uses = tokens.join(rule_tokens.select("token").distinct(), "token").groupBy("token").count()
    rarest = rule_tokens.join(uses, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
    indexed = rules.join(rarest, "rule").select("rule", "verdict", F.col("rarest.token").alias("token"), _expression(F.col("rule")).alias("expression"))

    fits = F.when(F.expr("host || path RLIKE expression"), F.struct(~F.col("rule").startswith("*"), F.length("rule"), "rule", "verdict"))
    judged = tokens.join(indexed, "token", "left").groupBy("page_id", "host", "path")
    best = judged.agg(F.max(fits).alias("best"), F.count_if(F.col("token") == _ROW).alias("rows"))
    return best.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "page_id", "host", "path",
        F.when(~F.col("best.rule").startswith("*"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("best.rule").startswith("*"), F.col("best.rule")).alias("pattern"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every crawled page, judged by its url alone."""
    rules = [{"rule": k, "verdict": v} for k, v in (SITE_RULES | PATTERN_RULES).items()]
    return judge_urls(read_table(spark, data_dir, "pages"), literal_table(spark, rules, "rule: string, verdict: string"))
