"""URL filter: allow or block pages by rules on hosts and paths.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains. Every URL is expanded into the expressions a rule could have: each
suffix of its host at a dot, combined with the beginnings of its path. Both
sides are joined on a few digits of the expressions' SHA-256 digest, and a match
counts when the full digests agree, as lists of blocked sites are published as
digests. The longest fitting rule decides; without one the page is allowed.

Everything is built from Spark's own functions. Spark chooses how to join: a
small rule list is broadcast, a large one is shuffled, and the expressions that
many URLs share are then split as skewed keys.

Edge cases: a null URL and one without ``://`` have an empty host and path and
fit no rule. Repeated rows stay as often as they occur. Rules given twice count
once, and block when they disagree. Rules with a null host, path or action are
ignored. Columns other than the id and the URL don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Digits of the digest that are joined on.
SHORT_DIGITS = 8
DEFAULT_VERDICT = "allow"

PAGE_RULES = """SELECT * FROM VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, action)"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) between the first ``://`` and the next ``/``, ``?`` or ``#``, and the path after it."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every suffix of the host followed by the beginning of the path in each of the lengths that it reaches."""
    labels = F.split(host, r"\.")
    size = F.size(labels)
    suffixes = F.transform(F.sequence(F.lit(1), size), lambda k: F.array_join(F.slice(labels, k, size), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each page's id, host, path, deciding rule (or null) and verdict."""
    text = F.concat("host", "path")
    listed = (
        rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "action").dropna()
        .groupBy("host", "path").agg(F.max("action").alias("action"))
        .select(F.sha2(text, 256).alias("rule_digest"), text.alias("rule"), F.length("host").alias("host_length"), "action")
        .withColumn("rule_short", F.substring("rule_digest", 1, SHORT_DIGITS))
    )
    # As many values as the longest rule path has characters, at most.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).dropna().distinct().collect()) or [0]
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    expanded = parted.select("*", F.posexplode_outer(expressions(F.col("host"), F.col("path"), lengths)).alias("number", "expression"))
    asked = expanded.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    matched = asked.join(listed, (F.col("short") == F.col("rule_short")) & (F.col("digest") == F.col("rule_digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "host_length", "rule", "action")))
    judged = matched.groupBy("page_id", "url", "host", "path").agg(
        best.alias("best"), F.count_if(F.coalesce("number", F.lit(0)) == 0).alias("copies")
    )
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page by ``PAGE_RULES``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.sql(PAGE_RULES))
