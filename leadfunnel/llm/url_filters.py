"""URL allow and block rules that reach the aliases of a page.

A rule names a host, all subdomains included, and the start of a path. URLs
that no rule fits are judged by the pages they redirect to or name as their
canonical address: such links join URLs into groups, and a group with a blocked
member is blocked as a whole, unless a rule allows one of its members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import run_folder, stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"""(?i)<link\b[^<>]*\brel\s*=\s*["']?canonical\b[^<>]*>"""
CANONICAL_URL = r"""(?i)\bhref\s*=\s*["']?([^"'\s<>]+)"""
REFRESH_TAG = r"""(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def declared_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page's `url` to the canonical address and the redirect that its `html` declares.

    Addresses that start with `/` are completed with the page's host. Other relative ones are passed over.
    """
    def target(word: str, tag: str, address: str) -> Column:
        return F.when(F.contains(F.lower("html"), F.lit(word)), F.regexp_extract(F.regexp_extract("html", tag, 0), address, 1))

    site = F.regexp_extract("url", r"^[^/]*://[^/?#]*", 0)
    found = pages.select(F.col("url").alias("a"), site.alias("site"), F.explode(F.array(
        target("canonical", CANONICAL_TAG, CANONICAL_URL), target("refresh", REFRESH_TAG, REFRESH_URL))).alias("b"))
    full = F.when(F.col("b").rlike("^/(?!/)"), F.concat("site", "b")).when(F.contains("b", F.lit("://")), F.col("b"))
    return found.select("a", full.alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())


def _by_rule(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Host, path and, where one fits, the longest rule and its verdict for each distinct `url`."""
    split = [(verdict, rule, *rule.partition("/")[::2]) for verdict, rule in rules]
    table = urls.sparkSession.createDataFrame([(v, r, host, f"/{path}") for v, r, host, path in split],
                                              "verdict string, rule string, rule_host string, rule_path string")
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    parsed = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = (parsed.select("url", "path", F.explode(domains).alias("rule_host")).join(table, "rule_host")
               .where(F.startswith("path", "rule_path")).groupBy("url")
               .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    return parsed.join(fitting, "url", "left").select("url", "host", "path", "best.rule", F.col("best.verdict").alias("own"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame) -> DataFrame:
    """Judge the `url` of every row of `pages` (page_id, url).

    `rules` are pairs such as ("block", "example.com/en/"); the longest fitting
    one decides. `links` (a, b) are redirects and canonical addresses. One row
    per row of `pages`: page_id, host, path, rule (null if none fits) and
    verdict, "allow" or "block". URLs that neither rules nor aliases decide are
    allowed, as are missing ones; an empty table gives no rows; other columns
    are ignored.
    """
    folder = run_folder(pages.sparkSession, "url-filters")
    links = stored(links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()), folder, "links")
    urls = pages.select("url").union(links.select("a")).union(links.select("b")).where(F.col("url").isNotNull()).distinct()
    judged = stored(_by_rule(urls, rules), folder, "judged")
    groups = connected_components(links, folder)
    ruled = judged.where(F.col("own").isNotNull()).join(groups, F.col("url") == F.col("node"))
    # Of the two verdicts, the smaller word has precedence.
    decided = ruled.groupBy("component").agg(F.min("own").alias("shared"))
    aliases = groups.join(decided, "component").select(F.col("node").alias("url"), "shared")
    verdicts = judged.join(aliases, "url", "left").select(
        "url", "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"))
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
