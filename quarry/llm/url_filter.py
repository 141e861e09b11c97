"""URL filter: explicit rules first, then a tree of path templates judged by the pages that rules label.

For every host the path segments are followed from left to right.  A segment that a fair
share of its siblings' pages have stays as it is, all others (numbers, slugs) become a wildcard.
Templates of a host whose share of allowed pages does not differ beyond
chance are merged, and a template is rejected if its smoothed share of allowed pages is under
``REJECT_BELOW``.  Smoothing leans on the host's share, and that one on the share of all pages.

Everything is built-in DataFrame functions; counts are pre-aggregated, so one host may
have any part of all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: (host and path prefix, whether to allow it)
RULES = (("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))
DEPTH = 3  # levels of the tree; deeper segments share one wildcard
LEAST_SHARE = 0.05  # of the pages under a node, for a segment to stay
LEAST_PAGES = 5  # likewise
REJECT_BELOW = 0.4  # templates that no rule says anything about stay near their prior and pass
STRENGTH = 4.0  # pages that a prior share counts as
DIFFERENCE = 1.96  # standard errors


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a url; both empty for a null one or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[tuple[str, bool], ...], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and whether it allows; null without one.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    rule, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for text, allow in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, allowed = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(allow)).otherwise(allowed)
    return rule, allowed


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to pages with ``host`` and ``path``: variable segments are ``*``."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    pages = pages.withColumn("_segments", segments).withColumn("template", F.lit(""))
    for level in range(DEPTH):
        pages = pages.withColumn("_segment", F.get("_segments", F.lit(level)))
        counts = pages.where("_segment is not null").groupBy("host", "template", "_segment").agg(F.count("*").alias("_n"))
        under = counts.groupBy("host", "template").agg(F.sum("_n").alias("_all"))
        # At most 1 / LEAST_SHARE segments stay under a node.
        stays = (counts.join(under, ["host", "template"]).where((F.col("_n") >= LEAST_PAGES) & (F.col("_n") >= F.col("_all") * LEAST_SHARE))
                 .select("host", "template", "_segment", F.lit(True).alias("_stays")))
        pages = (pages.join(stays, ["host", "template", "_segment"], "left")
                 .withColumn("template", F.when(F.col("_segment").isNull(), F.col("template")).otherwise(
                     F.concat("template", F.lit("/"), F.when(F.col("_stays"), F.col("_segment")).otherwise("*"))))
                 .drop("_stays", "_segment"))
    deeper = F.when(F.size("_segments") > DEPTH, "/**").otherwise("")
    return pages.withColumn("template", F.concat("template", deeper)).drop("_segments")


def template_purity(pages: DataFrame) -> DataFrame:
    """(host, template, purity): smoothed share of allowed pages, from ``allowed`` where it is known.

    Neighbours in the order of their shares are merged while they differ by less than chance.
    Without any known page every purity is 1.
    """
    good, known = F.sum(F.col("allowed").cast("int")), F.count("allowed")
    nodes = pages.groupBy("host", "template").agg(F.coalesce(good, F.lit(0)).alias("good"), known.alias("known"))
    hosts = nodes.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("known").alias("host_known"))
    whole = Window.partitionBy()
    everywhere = F.coalesce(F.try_divide(F.sum("host_good").over(whole), F.sum("host_known").over(whole)), F.lit(1.0))
    hosts = hosts.select("host", ((F.col("host_good") + STRENGTH * everywhere) / (F.col("host_known") + STRENGTH)).alias("prior"))
    share = (F.col("good") + STRENGTH * F.col("prior")) / (F.col("known") + STRENGTH)
    ordered = Window.partitionBy("host").orderBy("share", "template")  # a host has few templates
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("known") + STRENGTH))
    gap = F.col("share") - F.lag("share").over(ordered)
    apart = gap > DIFFERENCE * F.sqrt(F.pow("error", F.lit(2)) + F.pow(F.lag("error").over(ordered), F.lit(2)))
    merged = Window.partitionBy("host", "branch")
    return (nodes.join(hosts, "host").withColumn("share", share).withColumn("error", error)
            .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("branch", F.sum("apart").over(ordered))
            .select("host", "template", ((F.sum("good").over(merged) + STRENGTH * F.col("prior"))
                                         / (F.sum("known").over(merged) + STRENGTH)).alias("purity")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, bool], ...] = RULES) -> DataFrame:
    """All rows and columns of ``pages`` plus ``host``, ``path``, ``rule``, ``template``, ``purity``, ``verdict``.

    The verdict is the longest fitting rule's; without one, ``block`` if the template's purity is under
    ``REJECT_BELOW``, else ``allow``.  Null and malformed urls have an empty host and path and are judged by the
    share of all pages.
    """
    pages = pages.drop("host", "path", "rule", "template", "purity", "verdict", "allowed")
    host, path = url_parts()
    rule, allowed = matching_rule(rules, F.col("host"), F.col("path"))
    marked = pages.withColumn("host", host).withColumn("path", path).withColumn("rule", rule).withColumn("allowed", allowed)
    placed = path_templates(marked)
    good = F.coalesce("allowed", F.col("purity") >= REJECT_BELOW)
    return (placed.join(template_purity(placed), ["host", "template"], "left")
            .withColumn("verdict", F.when(good, "allow").otherwise("block"))
            .select(*pages.columns, "host", "path", "rule", "template", "purity", "verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")
