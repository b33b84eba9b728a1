"""Allowing and blocking URLs by host and path rules, the most specific rule winning.

A rule such as ``example.org/es/`` covers a host, its subdomains and all paths
with that beginning.  Written with the host's labels reversed
(``org.example/es/``), the URLs it covers on one host follow one another in
sorted order: a rule is an interval, and intervals nest or are apart.  One
sorted sweep over rules and URLs then carries the stack of nested rules of the
last interval begun, and each URL takes the innermost that still covers it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.staging import unused_name

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: The rules of the page filter: (verdict, host, path).
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, URL, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule's interval start ``_key`` and its ``_stack``: itself and the rules around it.

    The innermost comes first.  A rule around another has a key that begins
    the other's, so the stack is found by an equal join on those beginnings.
    Repeated rules count once; of contrary ones for the same key, ``block`` wins.
    """
    keyed = rules.select(
        F.concat(F.array_join(_reversed_labels(ascii_lower(F.col("host"))), "."), F.col("path")).alias("_key"),
        F.concat("host", "path").alias("rule"), "verdict",
    ).where("_key is not null").groupBy("_key").agg(F.max(F.struct("verdict", "rule")).alias("r"))
    outer = keyed.select(
        F.col("_key").alias("_outer"),
        F.struct(F.length("_key").alias("size"), F.col("_key").alias("key"),
                 F.col("r.rule").alias("rule"), F.col("r.verdict").alias("verdict")).alias("_rule"))
    begun = keyed.select("_key", F.explode(F.sequence(F.lit(1), F.length("_key"))).alias("n"))
    return (
        begun.select("_key", F.substring(F.col("_key"), F.lit(1), F.col("n")).alias("_outer"))
        .join(outer, "_outer")
        .groupBy("_key").agg(F.sort_array(F.collect_list("_rule"), asc=False).alias("_stack"))
    )


def match_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (null without a rule) to every page.

    The longest fitting rule wins.  A null URL, or one without ``://``, has an
    empty host and path and fits no rule.  Distinct URLs are swept once, dealt
    evenly over tasks that each see all rule intervals, whatever host is large.
    Columns of ``pages`` with the added names are replaced.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    distinct = pages.select("host", "path").where("host != ''").distinct()
    # A URL lies in intervals of its host and of every host above it.
    labels = _reversed_labels(F.col("host"))
    probes = distinct.select(
        "host", "path", F.pmod(F.xxhash64("host", "path"), F.lit(parts)).cast("int").alias("_part"),
        F.explode(F.transform(labels, lambda _, i: F.concat(
            F.array_join(F.slice(labels, 1, i + 1), "."), F.col("path")))).alias("_key"))
    intervals = nested_rules(rules).select(
        "_key", "_stack", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    sweep = Window.partitionBy("_part").orderBy("_key", F.col("host").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = (
        probes.unionByName(intervals, allowMissingColumns=True)
        .withColumn("_stack", F.last("_stack", ignorenulls=True).over(sweep))
        .where("host is not null and _stack is not null")
        .withColumn("_fit", F.expr("get(filter(_stack, r -> startswith(_key, r.key)), 0)"))
        .where("_fit is not null")
    )
    found = swept.groupBy("host", "path").agg(F.max("_fit").alias("_fit"))
    fit = unused_name(pages, "_fit")
    return (
        pages.join(found.withColumnRenamed("_fit", fit), ["host", "path"], "left")
        .withColumns({"rule": F.col(fit)["rule"], "verdict": F.col(fit)["verdict"]})
        .drop(fit)
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the page rules; pages without a rule are allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in PAGE_RULES])))
    return match_rules(pages, rules).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
