"""Allow and block rules for URLs, carried over to the other addresses of the same page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"(?i)(?<=[?&])(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?(?:&|$)"

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*\burl\s*=\s*([^"'\s>]+)"""

BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty where there is none or the URL is null."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path from its first slash up to a query or fragment."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def plain_address(url: Column) -> Column:
    """The address that variants of one page share.

    Scheme, ``www.`` or ``m.`` before the host, fragment, tracking parameters and a closing slash
    are left out. It holds no ``://``, so it never equals a URL. URLs without ``://`` have none.
    """
    query = F.regexp_replace(F.regexp_extract(after_scheme(url), r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.when(F.locate("://", url) > 0, F.concat(
        F.regexp_replace(url_host(url), r"^(?:www|m)\.", ""), F.regexp_replace(url_path(url), r"/$", ""),
        F.regexp_replace(query, r"[?&]$", "")))


def without_dots(path: Column) -> Column:
    """A path from its first slash, with ``.`` and ``..`` followed."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part:
                       F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def link_target(link: Column, page: Column) -> Column:
    """The address that a link on a page leads to; null for empty links and ones like ``mailto:``."""
    site = F.regexp_extract(page, r"^[^:/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    rest = F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(page), r"^/(.*/)", 1))
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), link) \
        .when((link == "") | (site == "") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.lit(None)) \
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"^[^:]*:", 0), link)) \
        .when(link.startswith("#"), F.concat(F.regexp_extract(page, r"^[^#]*", 0), link)) \
        .when(link.startswith("?"), F.concat(site, url_path(page), link)) \
        .when(link.startswith("/"), F.concat(site, without_dots(path), rest)) \
        .otherwise(F.concat(site, without_dots(F.concat(folder, path)), rest))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target``: the redirects and canonical links that pages declare in their HTML.

    Relative targets start from the page's address, or from the ``<base>`` that it declares.
    """
    declared = pages.select(F.col(url).alias("source"), F.regexp_extract(html, BASE, 1).alias("base"), F.explode(F.array(
        F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))).alias("target")).where("target != ''")
    base = F.coalesce(link_target(F.col("base"), F.col("source")), F.col("source"))
    return declared.withColumn("base", base) \
        .select("source", link_target(F.col("target"), F.col("base")).alias("target")).dropna().distinct()


def fitting_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict``: the longest rule that fits each URL, for URLs that one fits.

    ``rules`` holds ``rule`` (a host, then a path from its first slash) and ``verdict`` (``allow``
    or ``block``). A rule fits its host and all subdomains, if the path starts with the rule's.
    Of repeated rules, an ``allow`` counts before a ``block``.
    """
    keyed = rules.where(F.locate("/", "rule") > 0).select(
        F.substring_index("rule", "/", 1).alias("suffix"),
        F.expr("substring(rule, locate('/', rule))").alias("prefix"), "rule", "verdict")
    labels = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    candidates = urls.select("url", url_path(F.col("url")).alias("path"), F.explode(suffixes).alias("suffix"))
    fits = candidates.join(keyed, "suffix").where(F.expr("startswith(path, prefix)"))
    order = F.struct(F.length("rule"), (F.col("verdict") == "allow").cast("int"), "rule")
    return fits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")) \
        .select("url", "best.rule", "best.verdict")


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for every distinct, non-null ``url``.

    A URL that a rule fits gets the rule's verdict, so an explicit ``allow`` always stands. Any
    other URL follows its aliases: URLs that share a plain address with it or that redirects and
    canonical links (``links``: ``source, target``) join to it, however many steps away. It is
    blocked if one of them is blocked and none is explicitly allowed, and allowed otherwise.
    Link targets count as aliases even where no page was fetched from them.
    """
    urls = urls.select("url").where(F.col("url").isNotNull()).distinct()
    known = urls.unionByName(links.select(F.explode(F.array("source", "target")).alias("url"))).distinct()
    ruled = fitting_rule(known, rules)
    joined = links.select("source", "target").unionByName(
        known.select(F.col("url").alias("source"), plain_address(F.col("url")).alias("target")))
    groups = connected_components(joined, "source", "target").withColumnRenamed("node", "url")
    decided = groups.join(ruled, "url").groupBy("component").agg(
        F.max((F.col("verdict") == "allow").cast("int")).alias("allowed"))
    inherited = groups.join(decided.where(F.col("allowed") == 0), "component", "left_semi") \
        .select("url", F.lit("block").alias("inherited"))
    return urls.join(ruled, "url", "left").join(inherited, "url", "left") \
        .select("url", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id",
                url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page, repeated rows included.

    ``rules`` lists (verdict, rule) pairs. Pages without a URL have an empty host and path and
    are allowed. Other columns of ``pages`` are not looked at.
    """
    spark = pages.sparkSession
    rule_table = spark.createDataFrame(list(rules), "verdict string, rule string")
    verdicts = judge_urls(pages.select(F.col(url).alias("url")), page_links(pages, url, html), rule_table)
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    return own.join(verdicts, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
