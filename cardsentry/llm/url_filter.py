"""Allow and block rules for page addresses, extended to redirect aliases.

A rule names a host and a path; it fits that host and all its subdomains when the
path of the address starts with the rule's.  The longest fitting rule decides.
Addresses that no rule fits take over the decision of their aliases: addresses
joined by redirects or canonical links form one component, and a component that
holds a blocked address is blocked unless a rule allows one of its members.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.components import connected_components
from cardsentry.llm.tables import landed


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """verdict and text of the longest rule that fits, else null; of equally long ones, allow."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(found)
    return found


def without_dots(url: str | None) -> str | None:
    """The address with ``.`` and ``..`` in its path resolved."""
    found = re.match(r"([^:]*://[^/?#]*)(/[^?#]*)(.*)", url or "", re.S)
    if not found:
        return url
    parts, kept = found[2].split("/"), []
    for part in parts:
        if part == "..":
            del kept[max(len(kept) - 1, 1) :]
        elif part != ".":
            kept.append(part)
    return found[1] + "/".join(kept + [""] * (parts[-1] in (".", ".."))) + found[3]


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) addresses of canonical links and refresh redirects in the pages' whole html."""
    tags = pages.select(F.col("url").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), 1)).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    links = tags.select("source", F.udf(lambda x: x and html.unescape(x))(F.coalesce(canonical, refresh)).alias("href")).where("href != '' and source is not null")
    scheme, origin = F.regexp_extract("source", r"^([^:]*:)//", 1), F.regexp_extract("source", r"^([^:]*://[^/?#]*)", 1)
    folder = F.regexp_extract("source", r"^([^:]*://[^/?#]*(?:/[^?#/]*)*/)", 1)
    target = F.when(F.col("href").contains("://"), F.col("href")).when(F.col("href").startswith("//"), F.concat(scheme, "href")).when(F.col("href").startswith("/"), F.concat(origin, "href")).otherwise(F.concat(F.when(folder != "", folder).otherwise(F.concat(origin, F.lit("/"))), "href"))
    return links.select("source", F.udf(lambda x: without_dots(x))(target).alias("target"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``redirects`` may add observed redirects as (source, target).  Pages without an
    address, or with one that lacks ``://``, have an empty host and path, fit no
    rule and are allowed.  Null html has no links.  Repeated rows stay.
    """
    def node(url: str) -> Column:  # the scheme and the fragment don't tell pages apart
        return F.xxhash64(host_of(F.col(url)), F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1))

    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = landed(links.where(F.col("source").contains("://") & F.col("target").contains("://")), "redirects")
    found = connected_components(links.select(node("source").alias("a"), node("target").alias("b")))
    ends = links.select(F.col("source").alias("url")).unionByName(links.select(F.col("target").alias("url"))).distinct()
    ruled = ends.select(node("url").alias("node"), rule_of(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("v")).where("v is not null")
    blocked = found.join(ruled, "node").groupBy("component").agg(F.max((F.col("v") == "allow").cast("int")).alias("allowed")).where("allowed = 0")
    aliases = found.join(blocked, "component").select("node", F.lit("block").alias("alias")).distinct()

    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), node("url").alias("node"))
    judged = judged.withColumn("found", rule_of(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "alias", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules allow or block every page's address."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
