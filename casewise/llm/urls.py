"""URL filtering: rules by host and path, and a tree of path templates for all other URLs.

Where a rule fits, it decides.  The other URLs are judged by what the rules say about similar
ones.  Per host, path segments that vary become wildcards: segments with digits at once, and
sibling branches whose labelled shares do not differ by more than chance are merged into one.
A template is rejected when enough URLs of its own host are labelled under it and the share of
blocked ones, smoothed towards that of all labelled URLs, is high enough.  What the rules say about
one host therefore never blocks another.  All other URLs are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.common import LOWER, UPPER, table

#: (host, path, verdict); a rule fits its host with all subdomains, and paths that start so.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr/", "block")]
#: Blocked URLs at or above this smoothed share reject a template.
REJECT_SHARE = 0.8
#: Weight, in URLs, of the share over all hosts when a host's own is smoothed.
PRIOR = 5.0
#: Labelled URLs that a template needs on its own host to be rejected.
LEAST_LABELLED = 10


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def apply_rules(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with ``rule`` and ``ruled``, the verdict of the
    longest rule that fits, both null where none does."""
    verdict = rule = F.lit(None).cast("string")
    for host, path, then in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.concat(F.lit("."), "host").endswith("." + host))
                & F.col("path").startswith(path))
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(then)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "ruled": verdict})


def template_tree(urls: DataFrame) -> DataFrame:
    """Counts per (``host``, ``branch``, ``leaf``): ``n`` URLs, ``labelled`` and ``blocked``.

    ``branch`` is the first path segment and ``leaf`` the rest; segments with a digit are
    wildcards.
    """
    return urls.groupBy("host", "branch", "leaf").agg(
        F.count(F.lit(1)).alias("n"), F.count("ruled").alias("labelled"),
        F.count_if(F.col("ruled") == "block").alias("blocked"))


def with_template(urls: DataFrame) -> DataFrame:
    """``urls`` with ``branch`` and ``leaf``, the two levels of its path template."""
    plain = F.regexp_replace("path", r"/[^/]*[0-9][^/.]*", "/*")
    return urls.withColumns({"branch": F.regexp_extract(plain, r"^/[^/]*", 0),
                             "leaf": F.regexp_extract(plain, r"(?s)^/[^/]*(.*)$", 1)})


def judge_templates(tree: DataFrame) -> DataFrame:
    """(``host``, ``branch``, ``leaf``, ``purity``, ``known``, ``merged``): the smoothed blocked
    share, and whether enough URLs of the host are labelled to go by it."""
    overall = tree.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")),
                                  F.lit(0.0)).alias("overall"))
    level = Window.partitionBy("host", "branch")
    own = tree.withColumns({"branch_labelled": F.sum("labelled").over(level),
                            "branch_blocked": F.sum("blocked").over(level)})
    share = F.try_divide(F.col("blocked"), F.col("labelled"))
    pooled = F.try_divide(F.col("branch_blocked"), F.col("branch_labelled"))
    # Two standard errors of a share at most, as in a test of equal proportions.
    chance = F.lit(1.0) / F.sqrt(F.greatest(F.col("labelled"), F.lit(1)))
    merged = F.coalesce(F.abs(share - pooled) <= chance, F.lit(True))
    own = own.withColumn("merged", merged).crossJoin(F.broadcast(overall))
    blocked = F.when(F.col("merged"), F.col("branch_blocked")).otherwise(F.col("blocked"))
    labelled = F.when(F.col("merged"), F.col("branch_labelled")).otherwise(F.col("labelled"))
    purity = (blocked + PRIOR * F.col("overall")) / (labelled + PRIOR)
    return own.select("host", "branch", "leaf", purity.alias("purity"),
                      (labelled >= LEAST_LABELLED).alias("known"), "merged")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): host, path, rule, verdict, and for URLs
    judged by the tree their template and its blocked share.

    A null URL has an empty host and path, fits no rule that names a host, and is allowed.
    """
    host, path = split_url(F.col("url"))
    urls = with_template(apply_rules(
        pages.select("page_id", host.alias("host"), path.alias("path")), rules))
    judged = judge_templates(template_tree(urls))
    found = urls.join(judged, ["host", "branch", "leaf"])
    by_tree = F.when(F.col("known") & (F.col("purity") >= REJECT_SHARE), "block").otherwise("allow")
    template = F.concat("branch", F.when(F.col("merged"), "/**").otherwise(F.col("leaf")))
    return found.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_tree).alias("verdict"),
        F.when(F.col("ruled").isNull(), template).alias("template"),
        F.when(F.col("ruled").isNull(), F.col("purity")).alias("blocked_share"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the URL of every page."""
    return filter_urls(table(spark, tables_dir, "pages"), RULES)
