"""URL filtering with rules, carried to redirects and other addresses of the same page."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remessa.llm.components import connected_components


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, and for paths with a prefix."""

    verdict: str
    host: str
    path: str = "/"


# Query parameters that say where a visit came from and never select another page.
TRACKING = r"(^|&)(utm_[a-z]+|fbclid|gclid)=[^&]*"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; '' without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #; '' without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a structure (rule, verdict); NULL if none does.

    Among rules of one length the one with the longer host counts.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def plain_address(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, TRACKING, "$1"), "^&+|&+$|&+(?=&)", "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def stated_targets(html: Column) -> Column:
    """Addresses, absolute or relative, that a page names as its canonical link or refreshes to."""
    canonical = F.regexp_extract_all(html, F.lit(
        r"(?is)<link\b(?=[^<>]*\brel\s*=\s*[\"']?canonical\b)[^<>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"), 1)
    refresh = F.regexp_extract_all(html, F.lit(
        r"(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^<>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"), 1)
    return F.transform(F.concat(canonical, refresh), with_ampersands)


def with_ampersands(address: Column) -> Column:
    """An address out of an attribute, where HTML writes & as an entity."""
    return F.regexp_replace(address, "(?i)&(amp|#38|#x26);", "&")


def without_dots(path: Column) -> Column:
    """A path whose . and .. segments are carried out."""
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    # A path that ends in a dot segment names a folder.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.array_join(F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array(F.lit("")), step), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), walked).otherwise(path)


def resolved(target: Column, base: Column) -> Column:
    """The absolute address of a target on a page at ``base``; NULL if it has none, as with mailto:."""
    scheme, site = F.regexp_extract(base, r"(?s)^(.*?:)//", 1), F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.substring(target, F.length(path) + 1, F.length(target))
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(base), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/"))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("#"), base)
            .when(target.startswith("?"), F.concat(site, path_of(base), target))
            .otherwise(F.concat(site, without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest)))


def base_of(html: Column, url: Column) -> Column:
    """The address that relative targets of a page start from: its <base>, else its own."""
    stated = with_ampersands(F.regexp_extract(html, r"(?is)<base\b[^<>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    return F.when(stated != "", F.coalesce(resolved(stated, url), url)).otherwise(url)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """Rows ``(key, host, path, rule, verdict)``, one per page.

    Pages are aliases of one another when redirects or canonical links connect them, or
    when their addresses differ only in scheme, fragment, tracking parameters or closing
    slash. A page without a fitting rule takes the verdict of its aliases: allowed if a
    rule allows any of them, else blocked if a rule blocks any, else allowed. A missing
    address has no host, path, rule or alias and is allowed.
    """
    address = F.when(F.contains(F.col(url), F.lit("://")), plain_address(F.col(url)))
    judged = pages.select(F.col(key).alias("page"), address.alias("address"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("own", longest_rule(F.col("host"), F.col("path"), rules))
    edges = (pages.select(address.alias("address"), F.col(url).alias("url"), F.col(html).alias("html"),
                          F.explode(stated_targets(F.col(html))).alias("target"))
             .select("address", "target", base_of(F.col("html"), F.col("url")).alias("base"))
             .select("address", resolved(F.col("target"), F.col("base")).alias("target")).where("target IS NOT NULL")
             .select("address", plain_address(F.col("target")).alias("other"), "target"))
    groups = connected_components(edges, "address", "other")
    # A target that was never fetched as a page still carries its rule's verdict.
    targets = edges.select(F.col("other").alias("address"),
                           longest_rule(host_of(F.col("target")), path_of(F.col("target")), rules).alias("own"))
    opinions = (judged.select("address", "own").union(targets)
                .where("address IS NOT NULL AND own IS NOT NULL")
                .groupBy("address").agg(F.min("own.verdict").alias("opinion")))
    named = groups.select(F.col("node").alias("address"), "component")
    group = F.coalesce("component", "address")
    verdicts = (opinions.join(named, "address", "left").groupBy(group.alias("group"))
                .agg(F.min("opinion").alias("alias_verdict")))  # "allow" sorts before "block"
    return (judged.join(named, "address", "left").withColumn("group", group).join(verdicts, "group", "left")
            .select(F.col("page").alias(key), "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict")))
