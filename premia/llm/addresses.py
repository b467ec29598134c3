"""Block and allow web addresses by rules, and carry blocks over to the other addresses of the same page.

A page is often reached by several addresses: some redirect, others name a canonical one.  Such links join addresses
into groups, found as connected components.  An address that no rule speaks of is blocked if another one of its group
is, unless the group also has one that a rule allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.llm.components import components
from premia.llm.stored import stored

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = "verdict string, host string, path string"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), LETTERS, LETTERS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def place_of(url: Column) -> Column:
    """Host, path and query: the same for http and https and for every fragment.  Null if there is no host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): where each page redirects to by a refresh tag, and its canonical address."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)(<(?:link|meta)\s[^<>]*>)"), 1)
    told = pages.select(F.col(url).alias("source"), F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\srel\s*=\s*[\"']?canonical\b"),
                       F.regexp_extract("tag", r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]*)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)\shttp-equiv\s*=\s*[\"']?refresh\b"),
                     F.regexp_extract("tag", r"(?i)url\s*=\s*[\"']?([^\"'\s>]*)", 1))
    goal = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    root, folder = F.concat(F.lit("http://"), host_of(F.col("source"))), F.regexp_replace(path_of(F.col("source")), "[^/]*$", "")
    whole = (F.when(goal.contains("://"), goal).when(goal.startswith("//"), F.concat(F.lit("http:"), goal))
             .when(goal.startswith("/"), F.concat(root, goal))
             .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), goal)))
    return told.where(goal != "").select("source", whole.alias("target"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(place, rule, verdict): the longest rule that fits each place (place, host, path), if any does.

    A rule fits its host and all subdomains, for paths that start with its own.  Of equally long ones the longer host
    comes first, and an allowing rule before a blocking one.
    """
    rules = rules.select(F.translate("host", LETTERS, LETTERS.lower()).alias("domain"), F.coalesce("path", F.lit("")).alias("start"), "verdict").distinct()
    labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    # only domains with as many labels as some rule has can meet one
    domains = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    met = places.select("place", "path", F.explode(domains).alias("domain")).join(rules, "domain").where(F.col("path").startswith(F.col("start")))
    rule = F.concat("domain", "start")
    best = F.max(F.struct(F.char_length(rule), F.char_length("domain"), F.col("verdict") == "allow", rule.alias("rule"), "verdict"))
    return met.groupBy("place").agg(best.alias("best")).select("place", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their addresses.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``; ``links`` has ``source`` and ``target``, two
    addresses of one page.  The verdict is that of the rule; without one it is block if a linked address, over any
    number of links, is blocked and none is allowed, and else allow.

    Null addresses and those without ``://`` have an empty host and path, fit no rule and are allowed.  Repeated pages
    are all returned.  Columns of ``pages`` with the names of the new ones are replaced.
    """
    new = {"host", "path", "rule", "verdict"}
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]).alias("kept"), F.col(url).alias("address"))
    rows = rows.select("kept", place_of(F.col("address")).alias("place"), host_of(F.col("address")).alias("host"), path_of(F.col("address")).alias("path"))
    links = stored(links.select("source", "target").distinct(), "address-links")
    ends = links.select(F.inline(F.array(F.struct(F.col("source").alias("address")), F.struct(F.col("target").alias("address")))))
    ends = ends.select(place_of(F.col("address")).alias("place"), host_of(F.col("address")).alias("host"), path_of(F.col("address")).alias("path"))
    places = rows.select("place", "host", "path").union(ends).where("place IS NOT NULL").distinct()
    ruled = fitting_rules(places, rules)

    edges = links.select(place_of(F.col("source")).alias("a"), place_of(F.col("target")).alias("b")).where("a <> b").distinct()
    groups = components(edges).select(F.col("id").alias("place"), "component")
    told = groups.join(ruled, "place").groupBy("component").agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"))
    aliases = groups.join(told.where("NOT allowed"), "component").select("place", F.lit("block").alias("inherited"))

    verdicts = ruled.join(aliases, "place", "full").select("place", "rule", F.coalesce("verdict", "inherited").alias("verdict"))
    judged = rows.join(verdicts, "place", "left")
    return judged.select("kept.*", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
