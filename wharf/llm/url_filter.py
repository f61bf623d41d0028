"""Allow and block decisions for URLs by rules, carried over to aliases.

A rule names a host and the beginning of a path.  Pages without a rule of their
own follow their aliases: pages that redirect to them or name them as canonical
address, or the other way round, over any number of links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.common import LOWER, UPPER, table
from wharf.llm.components import connected_components

#: Host, beginning of the path, and verdict of each rule.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_QUERY = r"(?s)^[^?#]*(\?[^#]*)"
_TAG = r"(?is)<link\b[^<>]*\brel\s*=\s*[\"']?canonical\b[^<>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b[^<>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^<>]*>"
_AMPERSAND = r"&(?:amp|AMP|#0*38|#[xX]0*26);"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules as a table ``(rule_host, rule_path, rule_verdict)``."""
    rows = F.array(*[F.struct(F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"), F.lit(v).alias("rule_verdict")) for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A to Z
    lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _address(url: Column) -> Column:
    """What names a page: host, path and query; null where there is no host."""
    host = url_host(url)
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.when(host != "", F.concat(host, path, F.regexp_extract(url, _QUERY, 1)))


def _absolute(link: Column, url: Column) -> Column:
    """A link found on the page ``url`` as a full URL."""
    site = F.concat(F.lit("http://"), url_host(url))
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link != "", F.concat(site, F.regexp_replace(url_path(url), "[^/]*$", ""), link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links ``(a, b)`` between page addresses, from
    the pages' own HTML (``link rel=canonical`` and ``meta refresh``), where
    ``&`` may be written as a character reference."""
    links = F.array(
        F.regexp_extract(F.regexp_extract("html", _TAG, 0), _HREF, 1), F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _TARGET, 1)
    )
    found = pages.where("url is not null and html is not null").select("url", F.explode(links).alias("link")).where("link != ''")
    found = found.withColumn("link", F.regexp_replace("link", _AMPERSAND, "&"))
    return found.select(_address(F.col("url")).alias("a"), _address(_absolute(F.col("link"), F.col("url"))).alias("b"))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``(host, path)``: the columns
    ``host``, ``path``, ``rule`` and ``rule_verdict``; no row where none fits.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  Of equally long rules the one with the longer host decides, then
    allow before block.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = addresses.select("host", "path").where("host != ''").distinct().withColumn("rule_host", F.explode(suffixes))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.char_length(rule), F.char_length("rule_host"), (F.col("rule_verdict") == "allow").alias("allow"), rule.alias("rule"), "rule_verdict")
    fitting = tried.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    best = fitting.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return best.select("host", "path", "best.rule", "best.rule_verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule`` (null
    where none fits) and ``verdict``.

    A page with a rule gets the rule's verdict.  Another page is blocked when
    an address that it is linked with, over any number of ``links(a, b)``, is
    blocked by a rule and none is allowed by one; else it is allowed.  Links
    default to those in the pages' HTML.  Null URLs and URLs without ``://``
    have an empty host and path, no rule, and are allowed.  Every input row
    gives one row, repeated rows too; other columns are left out.
    """
    pages = pages.select("page_id", "url", "html")
    groups = connected_components(page_links(pages) if links is None else links)
    url = F.concat(F.lit("http://"), F.col("node"))
    nodes = groups.select("node", "component", url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = nodes.join(match_rules(nodes, rules), ["host", "path"])
    states = ruled.groupBy("component").agg(F.bool_or(F.col("rule_verdict") == "allow").alias("allowed"))
    blocked = nodes.join(states.where("not allowed"), "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    asked = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address"))
    judged = asked.join(match_rules(asked, rules), ["host", "path"], "left").join(blocked, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "inherited", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the listed rules and the pages' links."""
    return judge(table(spark, sf_dir, "pages"), rule_table(spark))
