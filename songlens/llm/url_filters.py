"""Judging URLs by rules and by their path templates.

Paths of a host form a tree of templates.  Level by level, a path segment keeps
its own branch only if enough pages share it and their labels differ from those
of its siblings; ids and other variable segments, and branches that look alike
statistically, merge into a wildcard.  A template is rejected when the share of
good pages among its labelled ones is too low, after smoothing towards the
host's share and, for hosts with few labels, towards that of all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.runtime import store

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; without one, empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (verdict, rule) whose host is ``host`` or a parent domain and whose path begins ``path``; or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def path_templates(pages: DataFrame, min_pages: int = 20, z: float = 2.0) -> DataFrame:
    """Add ``template`` to pages with host, path and good (1, 0 or null for unlabelled).

    A segment keeps its branch if at least ``min_pages`` pages have it and its
    share of good pages lies ``z`` (1 or more) standard errors or more from its
    parent's.  Branches are split further, however deep the paths are, while
    they have enough pages and labels of both kinds; without these, no segment
    below could keep a branch, and all that follow are wildcards.
    """
    pages = pages.withColumn("segments", F.split(F.ltrim("path", F.lit("/")), "/", -1)).withColumn("template", F.lit(""))
    columns, done, level = [c for c in pages.columns if c != "segments"], [], 0
    pages = store(pages)
    while True:
        pages = pages.withColumn("segment", F.get("segments", F.lit(level)))
        wildcards = F.concat("template", F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0))))
        nodes = (
            pages.where(F.col("segment").isNotNull())
            .groupBy("host", "template", "segment")
            .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled"), F.sum("good").alias("n_good"))
        )
        parents = store(
            nodes.groupBy("host", "template")
            .agg(F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("n_good").alias("all_good"))
            .where((F.col("all_n") >= min_pages) & (F.col("all_good") > 0) & (F.col("all_good") < F.col("all_labelled")))
            .select("host", "template", ((F.col("all_good") + 1) / (F.col("all_labelled") + 2)).alias("usual"))
        )
        if parents.isEmpty():
            done.append(pages.withColumn("template", wildcards).select(columns))
            return reduce(DataFrame.unionByName, done)
        apart = F.abs(F.col("n_good") / F.col("labelled") - F.col("usual")) >= z * F.sqrt(
            F.col("usual") * (1 - F.col("usual")) / F.col("labelled")
        )
        branches = (
            nodes.where((F.col("n") >= min_pages) & (F.col("labelled") > 0))
            .join(parents, ["host", "template"])
            .where(apart)
            .select("host", "template", "segment", F.lit(True).alias("own"))
        )
        name = F.when(F.col("own"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        split = F.col("usual").isNotNull() & F.col("segment").isNotNull()
        pages = store(
            pages.join(parents, ["host", "template"], "left")
            .join(branches, ["host", "template", "segment"], "left")
            .withColumn("open", split)
            .withColumn("template", F.when(split, F.concat("template", name)).otherwise(wildcards))
            .select(*columns, "segments", "open")
        )
        done.append(pages.where(~F.col("open")).select(columns))
        pages, level = pages.where("open").drop("open"), level + 1


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, min_purity: float = 0.6, smoothing: float = 10.0
) -> DataFrame:
    """Allow or block each page by its URL.

    ``pages`` has page_id, url and good (1 or 0 where the page is labelled,
    else null); other columns are ignored.  ``rules`` are (allow or block,
    host/path) pairs and go before the templates.  Returns page_id, host, path,
    rule (or null), verdict, template and purity (smoothed share of good pages).

    A null URL or one without ``://`` has an empty host and path and is judged
    with the others of its kind.  Repeated rows each count.  Without any labels
    every page is taken as good.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    pages = store(path_templates(pages))
    labelled, good = F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good")
    templates = pages.groupBy("host", "template").agg(labelled, good)
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_n"), F.sum("n_good").alias("host_good"))
    overall = hosts.agg(((F.sum("host_good") + 1) / (F.sum("host_n") + 1)).alias("share"))
    smooth = lambda good, n, towards: (F.col(good) + smoothing * F.col(towards)) / (F.col(n) + smoothing)
    purity = (
        templates.join(hosts.join(F.broadcast(overall)).withColumn("host_share", smooth("host_good", "host_n", "share")), "host")
        .withColumn("purity", smooth("n_good", "labelled", "host_share"))
        .select("host", "template", "purity")
    )
    judged = pages.join(purity, ["host", "template"]).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)
    )
    by_template = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_template).alias("verdict"),
        "template",
        "purity",
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged; a page is labelled by the quality of the document whose number ends its path."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("good"))
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    numbered = pages.withColumn("doc_id", F.when(number != "", number).cast("bigint"))
    return judge_urls(numbered.join(labels, "doc_id", "left"))
