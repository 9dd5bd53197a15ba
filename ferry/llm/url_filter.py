"""Web addresses judged by rules and by a tree of path templates per host.

Written rules name a host, with all its subdomains, and the start of a path; the
longest one that fits decides. Pages without a rule are judged by the template of
their path. Level by level, path segments that take many different values under the
same host and parent become wildcards. Branches of one parent whose labelled pages
are about equally good are merged. A template is rejected when the smoothed share of
good pages among its labelled ones is too low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import scratch_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"^(?s)(?:(?!://).)*+://([^/?#]*+)([^?#]*+)"
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MIN_VALUES, VARIABLE_SHARE = 8, 0.2  # a segment varies when it has so many values, and so many per page
SIMILAR = 2.0  # branches closer than this many standard errors are merged
PRIOR_PAGES = 5.0  # the host's share of good pages counts as much as this many labelled pages
MIN_PURITY = 0.5


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for null and for text without ``://``."""
    address = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(address, PARTS, 1), UPPER, LOWER),
        "path": F.regexp_extract(address, PARTS, 2),
    })


def matching_rule(rules: dict[str, str]) -> F.Column:
    """The longest rule that fits host and path, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def with_template(pages: DataFrame) -> DataFrame:
    """Add ``template`` and ``parent``: the path with variable segments as ``*``, and the same without its last one.

    Each level is stored before the next one reads it, until no page has a segment
    left. Where fewer than ``MIN_VALUES`` pages are left under a host and template, no
    deeper segment can vary, so the rest of their paths is taken as it is.
    """
    spark = pages.sparkSession
    folder = scratch_dir(spark, "url-templates")
    parts = F.array_remove(F.split("path", "/"), "")
    pages.withColumns({"template": F.lit(""), "parent": F.lit(""), "open": F.size(parts) > 0}).write.parquet(f"{folder}/0")
    stored, level = [spark.read.parquet(f"{folder}/0")], 0
    while not (left := stored[-1].where("open")).isEmpty():
        left = left.withColumn("part", F.get(parts, F.lit(level)))
        values = left.groupBy("host", "template", "part").agg(F.count("*").alias("n"))
        shared = values.groupBy("host", "template").agg(F.count("*").alias("values"), F.sum("n").alias("pages")).where(
            F.col("pages") >= MIN_VALUES
        ).select("host", "template", (
            (F.col("values") >= MIN_VALUES) & (F.col("values") >= VARIABLE_SHARE * F.col("pages"))).alias("varied"))
        last, alone = F.size(parts), F.col("varied").isNull()
        between = F.transform(F.slice(parts, level + 1, last - level - 1), lambda x: F.concat(F.lit("/"), x))
        parent = F.when(alone, F.concat("template", F.array_join(between, ""))).otherwise(F.col("template"))
        name = F.when(alone, F.element_at(parts, -1)).when(F.col("varied"), "*").otherwise(F.col("part"))
        level += 1
        left.join(shared, ["host", "template"], "left").withColumns({
            "parent": parent, "template": F.concat(parent, F.lit("/"), name), "open": ~alone & (last > level),
        }).select(*stored[0].columns).write.parquet(f"{folder}/{level}")
        stored.append(spark.read.parquet(f"{folder}/{level}"))
    done = stored[0].where("NOT open")
    for more in stored[1:]:
        done = done.unionByName(more.where("NOT open"))
    return done.drop("open")


def template_purity(pages: DataFrame, good: str = "good") -> DataFrame:
    """host, template and the smoothed share of good pages among its labelled ones."""
    leaves = pages.groupBy("host", "parent", "template").agg(
        F.count(good).alias("n"), F.coalesce(F.sum(F.col(good).cast("double")), F.lit(0.0)).alias("k"))
    siblings = leaves.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    hosts = leaves.groupBy("host").agg(((F.sum("k") + PRIOR_PAGES) / (F.sum("n") + PRIOR_PAGES)).alias("host_share"))
    pooled = (F.col("all_k") + 1) / (F.col("all_n") + 2)
    error = F.sqrt(pooled * (1 - pooled) / F.greatest("n", F.lit(1)))
    alike = F.abs(F.col("k") / F.greatest("n", F.lit(1)) - pooled) <= SIMILAR * error
    merged = leaves.join(siblings, ["host", "parent"]).join(hosts, "host")
    merged = merged.withColumn("alike", (F.col("n") == 0) | alike)
    n, k = F.when(F.col("alike"), F.col("all_n")).otherwise(F.col("n")), F.when(F.col("alike"), F.col("all_k")).otherwise(F.col("k"))
    return merged.select("host", "parent", "template", ((k + PRIOR_PAGES * F.col("host_share")) / (n + PRIOR_PAGES)).alias("purity"))


def judge_pages(pages: DataFrame, url: str = "url", good: str = "good", rules: dict[str, str] = RULES,
                page_id: str = "page_id") -> DataFrame:
    """page_id, host, path, rule, template, purity and verdict (allow or block) of every page.

    ``good`` is 1, 0 or null for pages without a label. Hosts without labels are
    allowed. Pages without a usable address share the empty host and path.
    """
    parts = with_parts(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(good).alias("good")))
    placed = with_template(parts.drop("url"))
    judged = placed.join(template_purity(placed), ["host", "parent", "template"], "left").withColumn("rule", matching_rule(rules))
    verdict = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    for rule, action in rules.items():
        verdict = F.when(F.col("rule") == rule, action).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", "template", "purity", verdict.alias("verdict"))
