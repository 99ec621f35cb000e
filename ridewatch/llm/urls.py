"""Allow and block rules for URLs, carried over redirects and canonical links."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.components import connected_components
from ridewatch.llm.tables import lookup, packed, stored, unpacked

#: ``(verdict, rule)``: a host, then the start of a path.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)"
#: The ways to write ``&`` in HTML.
AMPERSAND = r"(?i)&(?:amp|#0*38|#x0*26);"
#: Scheme, user, host, path and query.
PARTS = r"^([^:/?#]+://)([^/?#]*@)?([^/?#]*)([^?#]*)([^#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the path, with A-Z in lower case, and the path up to ``?`` or ``#``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return _lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, null if none does; of equals, allow comes first.

    A rule fits its host and all subdomains where the path starts as the rule's does.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _resolved(path: Column) -> Column:
    """``path`` without the segments ``.`` and ``..``, each of the latter taking the one before along."""

    def add(kept: Column, segment: Column) -> Column:
        up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.concat(F.lit("/"), F.array_join(F.aggregate(F.slice(segments, 2, F.size(segments)), F.array().cast("array<string>"), add), "/"))


def _plain(url: Column) -> Column:
    """One way to write ``url``: no fragment, scheme and host in lower case, a path from ``/`` without dot segments."""
    scheme, user, host, path, query = (F.regexp_extract(url, PARTS, i) for i in range(1, 6))
    path = F.when(path == "", "/").when(path.rlike(r"/\.\.?(/|$)"), _resolved(path)).otherwise(path)
    whole = F.concat(_lower(scheme), user, _lower(host), path, query)
    return F.when(url.rlike(PARTS), whole).otherwise(F.regexp_extract(url, r"^([^#]*)", 1))


def _absolute(target: Column, url: Column) -> Column:
    """``target`` as a browser on the page ``url`` reads it."""
    scheme, root = F.regexp_extract(url, r"^([^:/?#]+:)", 1), F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(root, target))
        .otherwise(F.concat(folder, target))
    )


def aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges ``(a, b)`` between URLs that stand for one page: canonical links and redirects by ``<meta refresh>``."""
    html, url = F.col(html_col), F.col(url_col)
    href = F.regexp_extract(html, LINK, 0)
    href = F.concat(*(F.regexp_extract(href, HREF, i) for i in (1, 2, 3)))
    target = F.regexp_extract(F.regexp_extract(html, REFRESH, 0), TARGET, 1)
    ends = pages.where(url.isNotNull() & html.isNotNull()).select(url.alias("url"), F.explode(F.array(href, target)).alias("to"))
    ends = ends.where(F.col("to") != "").select(_plain(F.col("url")).alias("a"), F.regexp_replace("to", AMPERSAND, "&").alias("to"))
    return ends.select("a", _absolute(F.col("to"), F.col("a")).alias("b")).select("a", _plain(F.col("b")).alias("b"))


def judge_urls(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", rules=RULES, edges: DataFrame | None = None
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of those names.

    The longest rule that fits a page decides. Without one, a page is blocked if
    a page it is an alias of, over any number of redirects and canonical links,
    is blocked by a rule and none of them is allowed by one; all others are
    allowed. ``edges(a, b)`` adds redirects known from elsewhere, such as a crawl
    log. Aliases are found however they write the letter case of a host, ``..`` in a
    path or ``&`` in HTML. Null URLs and URLs without ``://`` have an empty host and
    path and fit no rule. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url_col))
    links = aliases(pages, url_col, html_col)
    if edges is not None:
        links = links.unionByName(edges.select(_plain(F.col("a")).alias("a"), _plain(F.col("b")).alias("b")))
    groups = lookup(connected_components(links))
    rows = packed(pages, url=_plain(F.col(url_col)), host=host, path=path)
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))

    known = groups.unionByName(groups.select(F.col("component").alias("node"), "component")).distinct()
    blocked = (
        known.select("component", rule_for(*host_and_path(F.col("node")), rules).getField("verdict").alias("verdict"))
        .groupBy("component")
        .agg(F.max(F.col("verdict") == "block").alias("block"), F.max(F.col("verdict") == "allow").alias("allow"))
        .where("block and not coalesce(allow, false)")
        .select("component")
    )
    blocked = lookup(stored(known.join(blocked, "component").select(F.col("node").alias("alias"), F.lit(True).alias("blocked")), "blocked"))
    rows = rows.join(blocked, F.col("url") == F.col("alias"), "left")
    spread = F.when(F.col("blocked"), "block").otherwise("allow")
    return unpacked(
        rows,
        pages.columns,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("found")["rule"],
        verdict=F.coalesce(F.col("found")["verdict"], spread),
    )
