"""Allow and block URLs by rules on hosts and paths.

A rule names a host, which stands for its subdomains too, and the start of a
path.  Each address is expanded into the host suffixes and path prefixes that
could be rules.  Expressions and rules meet by a short prefix of their digests,
where strangers may meet too, so the whole digests are compared next.  Of the
rules that are left the most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.llm.decontamination import LOWER, UPPER

#: Hexadecimal digits of a digest that are joined on.
PREFIX_DIGITS = 8
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ADDED = ("host", "path", "rule", "verdict")


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL, both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, ADDRESS, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _labels(host: str) -> Column:
    return F.when(F.col(host) == "", 0).otherwise(F.size(F.split(host, r"\.")))


def _digest(expression: str) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("short")]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds (host, path, verdict), with hosts in lower case.  A rule fits a URL whose
    host is the rule's or a subdomain of it, and whose path starts with the
    rule's path.  The longest fitting rule gives ``rule`` (its host and path) and
    ``verdict``; among equally long ones that with the longer host, and if the same
    rule is listed twice, ``block``.  URLs that no rule fits get a null ``rule``
    and the ``default`` verdict, and so do null URLs and texts that are no URL.

    Repeated rows each get their verdict, and an empty table of pages or rules
    is no special case.  Columns with the names of added ones are replaced.
    Equal addresses are judged once, so a site that holds most pages costs no
    more than another.
    """
    kept = [c for c in pages.columns if c not in ADDED]
    host, path = url_parts(url)
    rows = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    listed = rules.select("host", "path", "verdict", F.concat("host", "path").alias("rule")).where((F.col("path") == "") | F.startswith("path", F.lit("/")))
    # One entry for each number of host labels and length of path that rules have, however many rules there are.
    shapes = listed.select(_labels("host").alias("labels"), F.length("path").alias("chars")).distinct().collect()
    longest = max((s.chars for s in shapes), default=0)

    start = F.substring("path", 1, longest).alias("start")
    addresses = rows.select("host", start, _labels("host").alias("labels")).distinct()
    expression = lambda s: F.when(
        (F.col("labels") >= s.labels) & (F.length("start") >= s.chars), F.concat(F.substring_index("host", ".", -s.labels), F.substring("start", 1, s.chars))
    )
    expanded = addresses.select("host", "start", F.explode(F.array(*map(expression, shapes)).cast("array<string>")).alias("expression")).where("expression IS NOT NULL")
    rank = F.struct(F.length("rule"), F.length(F.col("host")), F.col("verdict") == "block", F.col("rule"), F.col("verdict"))
    keyed = listed.select(*_digest("rule"), rank.alias("rank"))
    met = expanded.select("host", "start", *_digest("expression")).alias("e").join(keyed.alias("r"), "short").where("e.digest = r.digest")
    decided = met.groupBy("host", "start").agg(F.max("rank").alias("rank")).select(F.struct("host", "start").alias("address"), "rank.rule", "rank.verdict")
    joined = rows.join(decided, F.struct("host", start) == F.col("address"), "left")
    return joined.select("row.*", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
