"""Allow and block rules for web addresses, matched by hashed expressions.

A rule names a host and the beginning of a path, and holds for the host and all its
subdomains.  An address is expanded into every pair of a host suffix and a path prefix that a
rule could have; the pairs meet the rules in an equality join on a short prefix of their
SHA-256 digest, and the full digest confirms a match.  The longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.sources.tables import read_table

# (verdict, host, beginning of the path)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
DEFAULT_VERDICT = "allow"
# Hexadecimal digits of the digest that the join compares first.
SHORT_DIGITS = 8

_RULE = ("verdict", "rule_host", "rule_path")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def url_verdicts(
    urls: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url", default: str = DEFAULT_VERDICT
) -> DataFrame:
    """Each distinct address with its host, path, the rule that decides and the verdict.

    Returns ``url, host, path, rule, verdict``; a missing address is one row with a NULL url.
    ``rule`` is the rule's host and path, NULL if none holds; the verdict is then ``default``.
    Of the rules that hold, the one with the longest host and path decides, then the one with
    the longer host.
    """
    parts = urls.select(F.col(url).alias("url")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # Numbered from the weakest to the strongest, so that the largest number decides.
    ranked = sorted(rules, key=lambda rule: (len(rule[1]) + len(rule[2]), len(rule[1]), rule))
    table = F.array(*[
        F.struct(F.lit(k).alias("number"), *[F.lit(x).alias(c) for c, x in zip(_RULE, rule, strict=True)])
        for k, rule in enumerate(ranked)
    ])
    listed = urls.sparkSession.range(1).select(F.inline(table))
    hashed = listed.select("number", _digest(F.col("rule_host"), F.col("rule_path")).alias("digest"))
    hashed = hashed.withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    # A rule can only equal a suffix of as many labels, and a prefix of as many characters, as it has.
    labels = F.array(*[F.lit(n) for n in sorted({host.count(".") + 1 for _, host, _ in rules})])
    lengths = F.array(*[F.lit(n) for n in sorted({len(path) for _, _, path in rules})])
    n_labels = F.size(F.split("host", r"\.", -1))
    expanded = (
        parts.withColumn("labels", F.explode(F.filter(labels, lambda n: n <= n_labels)))
        .withColumn("length", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))))
        .withColumn("digest", _digest(F.expr("substring_index(host, '.', -labels)"), F.expr("left(path, length)")))
        .select("url", "digest", F.substring("digest", 1, SHORT_DIGITS).alias("short"))
    )
    met = expanded.join(hashed, "short").filter(expanded["digest"] == hashed["digest"])
    decided = met.groupBy("url").agg(F.max("number").alias("number")).join(listed, "number")
    return parts.join(decided, "url", "left").select(
        "url", "host", "path", F.concat("rule_host", "rule_path").alias("rule"),
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = url_verdicts(pages, URL_RULES).withColumnRenamed("url", "judged")
    return pages.join(verdicts, F.col("url").eqNullSafe(F.col("judged"))).select(
        "page_id", "host", "path", "rule", "verdict"
    )
