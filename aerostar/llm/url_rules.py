"""Allow and block lists for URLs by a sort-merge range join.

A rule names a host and the start of a path; it fits that host and all of its subdomains. Written as a key (host labels
reversed, then the path), a rule is the interval of all keys that start with it, and intervals nest or lie apart. A URL
stands in the key order once for its host and once for each parent domain. One pass over the sorted keys carries the
stack of rules that are open at the last rule start; the innermost one that the URL's key starts with is its rule.

URLs are dealt evenly over many such passes and each pass gets all rules, so a host with most of the pages is spread
out. Null URLs and ones without ``://`` have an empty host and path. Every input row gives a row, also if ids repeat or
are null. If a rule is given with both verdicts, block wins. Other columns of the inputs are not looked at.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerostar.llm.common import stored

#: Verdict where no rule fits.
DEFAULT = "allow"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_labels(host: Column) -> Column:
    """``a.example.org`` as ``[org, example, a]``."""
    return F.reverse(F.split(host, r"\."))


def key_of(labels: Column, path: Column) -> Column:
    """Sortable key; the space ends the host, so that ``exam`` is no start of ``example``."""
    return F.concat(F.array_join(labels, "."), F.lit(" "), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) as key and ``open``: the stack of rules that hold there, innermost first."""
    keyed = stored(
        rules.select(key_of(reversed_labels(F.col("host")), F.col("path")).alias("key"),
                     F.concat("host", "path").alias("rule"), "verdict")
        .groupBy("key").agg(F.max("rule").alias("rule"), F.max("verdict").alias("verdict")), "rules")
    starts = keyed.select(F.col("key").alias("inner"), F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    outer = starts.select("inner", F.expr("substring(inner, 1, n)").alias("key")).join(keyed, "key")
    entry = F.struct(F.length("key").alias("size"), "key", "rule", "verdict")
    return outer.groupBy("inner").agg(F.sort_array(F.collect_list(entry), asc=False).alias("open")).withColumnRenamed(
        "inner", "key")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict of every row of ``pages(page_id, url)``."""
    passes = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    labels = reversed_labels(F.col("host"))
    points = urls.select(
        F.pmod(F.xxhash64("row"), F.lit(passes)).cast("int").alias("pass"), "row", "page_id", "host", "path",
        F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth"),
    ).withColumn("key", key_of(F.slice(labels, F.lit(1), F.col("depth")), F.col("path")))
    starts = nested_rules(rules).select(F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"), "key", "open")

    order = Window.partitionBy("pass").orderBy("key", F.col("row").isNotNull())
    swept = (
        points.unionByName(starts, allowMissingColumns=True)
        .withColumn("open", F.last("open", ignorenulls=True).over(order))
        .where("row is not null")
        .withColumn("fits", F.get(F.filter("open", lambda r: F.startswith(F.col("key"), r["key"])), F.lit(0)))
    )
    return swept.groupBy("pass", "row", "page_id", "host", "path").agg(F.max("fits").alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
