"""Allow and block rules for page addresses, carried over to aliases of a page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.components import connected_components
from forgepulse.sources.tables import read_table

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query as one string; what follows ``#`` is left out."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.concat(url_host(url), url_path(url), query)


def without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")

    def take(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.concat(done, F.array(step)))

    return F.array_join(F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), F.array(F.lit("")), take), "/")


def link_target(url: Column, link: Column) -> Column:
    """The whole address that ``link`` means on the page ``url``."""
    before = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    rest = F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(F.concat(F.lit("/"), F.ltrim(url_path(url), F.lit("/"))), r"(?s)^.*/", 0)
    path = F.when(before == "", url_path(url)).when(before.startswith("/"), without_dots(before)).otherwise(without_dots(F.concat(folder, before)))
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .otherwise(F.concat(F.lit("http://"), url_host(url), path, rest))
    )


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  Of equally long rules, one that allows wins.
    """
    ranked = sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow"))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")

    def choose(found: Column, rule: tuple[str, str, str]) -> Column:
        verdict, name, start = rule
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        return F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)

    return reduce(choose, ranked, none)


def alias_links(pages: DataFrame) -> DataFrame:
    """(src, dst): page addresses and where their canonical links and redirects lead.

    Read from ``<link rel="canonical" href=...>`` and ``<meta
    http-equiv="refresh" content="...url=...">``, in any order of attributes.
    Addresses are compared by host, path and query.  Relative ones start from
    the page's own.
    """
    tag = F.coalesce("html", F.lit(""))
    canonical = F.regexp_extract(tag, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        tag, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["'][^"'>]*?url\s*=\s*([^"'\s>]+)""", 1
    )
    found = pages.select("url", F.explode(F.array_distinct(F.array(canonical, refresh))).alias("to")).where("to <> ''")
    target = address(link_target(F.col("url"), F.replace("to", F.lit("&amp;"), F.lit("&"))))
    return found.select(address(F.col("url")).alias("src"), target.alias("dst")).where("src <> '' AND dst <> ''")


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page: (page_id, host, path, rule, verdict).

    A page's own longest rule decides.  Where none fits, its aliases do: pages
    and link targets joined by redirects and canonical links, directly or
    through others, form a group.  The group is allowed if a rule allows any
    of its addresses, else blocked if a rule blocks any, else allowed.  Null
    and malformed addresses have no rule and no aliases, so they are allowed.
    Repeated rows each come back; an empty table gives no rows.
    Only groups that a rule blocks and none allows are looked up, a row for
    each of their addresses.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    groups = connected_components(alias_links(pages))
    parts = F.regexp_extract("node", r"(?s)^[^/?]*", 0), F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1)
    ruled = groups.withColumn("said", longest_rule(*parts, rules)["verdict"])
    blocked = ruled.groupBy("component").agg(F.max(F.col("said") == "allow").alias("allowed"), F.max(F.col("said") == "block").alias("stopped"))
    aliases = (
        groups.join(blocked.where("stopped AND NOT allowed"), "component")
        .select(F.col("node").alias("alias"), F.lit("block").alias("passed"))
    )
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address")).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, F.col("address") == F.col("alias"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "passed", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by host and path rules."""
    return judge_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"))
