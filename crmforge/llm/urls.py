"""URL filter: listed host and path rules first, then path templates learnt per host.

A rule is a host and a path beginning, like ``example.org/es/``. It fits the
host and all its subdomains; of several that fit, the longest decides.

URLs that no rule fits are judged by templates. Each host has a tree of path
segments: a segment with digits, or one of very many values at its place,
becomes a wildcard. A branch without labelled URLs, or whose labelled URLs are
allowed about as often as those of its parent, merges with the parent, and so on
level by level up to the host as a whole; one that differs clearly stands on its
own. A template is rejected when the share of allowed URLs in the branch it ends
up in, smoothed towards the overall share, is below ``min_purity``. Labels are the
verdicts of the rules, so URLs on a host whose known pages are blocked are blocked
with them; a host without labels has the overall share.

How it scales: everything is built-in column expressions. URLs collapse to host
and template before any tree work, so a host with a third of all URLs is a few
rows. Defined results: a URL that is null or has no ``://`` has an empty host
and path and is judged like any other; no row is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Different segments at one place of a host beyond which rare ones become wildcards.
MANY_SEGMENTS = 50
RARE_SHARE = 0.02
#: Labelled URLs that the overall share counts for in smoothing.
PRIOR_WEIGHT = 10.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``)."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``rules`` map ``host/path`` to ``allow`` or ``block``."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: dict[str, str], min_purity: float = 0.2, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Per row: the id, ``host``, ``path``, the fitting ``rule`` or null, and the ``verdict``."""
    host, path = split_url(F.col(url_column))
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, verdict).otherwise(listed)
    shape = F.transform(F.split(F.regexp_replace("path", "^/", ""), "/"), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    rows = rows.withColumns({"listed": listed, "shape": shape})

    shapes = rows.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("urls"), F.count("listed").alias("labelled"),
        F.count_if(F.col("listed") == "allow").alias("allowed"))
    rejected = _template_purity(shapes).where(F.col("purity") < min_purity).select(
        "host", "shape", F.lit("block").alias("learnt"))
    return rows.join(rejected, ["host", "shape"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("listed", "learnt", F.lit("allow")).alias("verdict"))


def _merged_branch(above: Column, branch: Column) -> Column:
    """``above`` if ``branch`` has no labels or is allowed about as often, otherwise ``branch``."""
    labelled = F.greatest(F.lit(1), branch["labelled"])
    share = above["allowed"] / F.greatest(F.lit(1), above["labelled"])
    similar = F.abs(branch["allowed"] / labelled - share) <= 2 * F.sqrt(share * (1 - share) / labelled)
    return F.when((branch["labelled"] == 0) | similar, above).otherwise(branch)


def _template_purity(shapes: DataFrame) -> DataFrame:
    """Smoothed share of allowed URLs of the branch that each host and shape belongs to."""
    segments = shapes.select("host", "shape", "urls", F.posexplode("shape").alias("depth", "segment"))
    values = segments.groupBy("host", "depth", "segment").agg(F.sum("urls").alias("urls"))
    place = Window.partitionBy("host", "depth")
    rare = values.withColumns({"all": F.sum("urls").over(place), "kinds": F.count(F.lit(1)).over(place)}).where(
        (F.col("kinds") > MANY_SEGMENTS) & (F.col("urls") < RARE_SHARE * F.col("all"))).select(
        "host", "depth", "segment", F.lit("*").alias("wild"))
    template = F.transform(F.array_sort(F.collect_list(F.struct("depth", F.coalesce("wild", "segment").alias("segment")))),
                           lambda x: x["segment"])
    templates = segments.join(rare, ["host", "depth", "segment"], "left").groupBy("host", "shape").agg(template.alias("template"))
    named = shapes.join(templates, ["host", "shape"])
    tallies = [F.sum("labelled").alias("labelled"), F.sum("allowed").alias("allowed")]
    overall = shapes.agg(((F.sum("allowed") + 1) / (F.sum("labelled") + 2)).alias("prior"))
    leaves = named.groupBy("host", "template").agg(*tallies)

    # Every branch a template lies in, from the host as a whole (level 0) to the template itself.
    inside = leaves.withColumn("level", F.explode(F.sequence(F.lit(0), F.size("template")))).withColumn(
        "branch", F.md5(F.array_join(F.slice("template", F.lit(1), F.col("level")), "/")))
    branches = inside.groupBy("host", "level", "branch").agg(*tallies)
    line = inside.select("host", "template", "level", "branch").join(branches, ["host", "level", "branch"]).groupBy(
        "host", "template").agg(F.array_sort(F.collect_list(F.struct("level", "labelled", "allowed"))).alias("line"))
    judged = line.join(F.broadcast(overall)).select("host", "template", F.aggregate(
        F.slice("line", F.lit(2), F.size("line")), F.element_at("line", 1), _merged_branch).alias("branch"), "prior").select(
        "host", "template", ((F.col("branch.allowed") + PRIOR_WEIGHT * F.col("prior")) / (F.col("branch.labelled") + PRIOR_WEIGHT)).alias("purity"))
    return named.select("host", "shape", "template").join(judged, ["host", "template"]).select("host", "shape", "purity")
