"""Verdicts for urls by host and path rules, found in one sorted sweep.

Host names are reversed, so that a rule and everything below it form one interval of sorted keys.
Urls and rules are range-partitioned and sorted together. A sweep over a partition keeps a stack of
the rules whose interval is open, and each url takes the longest one whose path it has.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
RULE_SCHEMA = "host string, path string, verdict string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a url; both empty for null or where there is no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``com.example.www.`` for ``www.example.com``: a domain's key begins the keys of all below it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenRules:
    """The stack of host names above the current key, each with its rules by path."""

    def __init__(self) -> None:
        self.hosts: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []

    def move_to(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}, set()))
        known = self.hosts[-1][1].get(path)
        self.hosts[-1][1][path] = min((rule, verdict), known or (rule, verdict), key=lambda x: x[1] != "block")
        self.hosts[-1][2].add(len(path))

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        for _, by_path, sizes in self.hosts:
            size = next((n for n in sorted(sizes, reverse=True) if path[:n] in by_path), None)
            if size is not None and len(by_path[path[:size]][0]) >= len(best[0] or ""):
                best = by_path[path[:size]]
        return best


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    stack, found = OpenRules(), []
    rows = rows.sort_values(["key", "is_url"], kind="stable")
    for row in rows.itertuples():
        stack.move_to(row.key)
        if row.is_url:
            found.append(stack.longest(row.path))
        else:
            stack.add(row.key, row.path, row.rule, row.verdict)
    out = rows.loc[rows["is_url"], ["page_id", "host", "path"]]
    return out.assign(rule=[x[0] for x in found], verdict=[x[1] for x in found])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has a host, a path prefix and a verdict. A rule holds for its host and all below it,
    where the path begins with the rule's. The longest rule wins, between equally long ones the one
    with the longer host; for the same host and path given twice, ``block`` wins. Without any rule the
    verdict is ``default`` and ``rule`` is null. Rules with a null are ignored, as are other columns.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        host_key(F.col("host")).alias("key"), F.lit(True).alias("is_url"), "page_id", "host", "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        host_key(F.lower("host")).alias("key"), F.lit(False).alias("is_url"), F.lit(None).cast("long").alias("page_id"),
        "host", "path", F.concat("host", "path").alias("rule"), "verdict",
    )
    # Path and id are part of the order, so one host's urls may fill many partitions.
    dealt = staged(
        urls.union(known).repartitionByRange("key", "is_url", "path", "page_id").withColumn("part", F.spark_partition_id()),
        "urls-and-rules",
    )
    # A partition also needs the rules that were opened before its first key and still hold there.
    first = dealt.where("is_url").groupBy("part").agg(F.min("key").alias("first"))
    labels = F.split("first", r"\.")
    above = first.select("part", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("n"), labels.alias("labels")).select(
        F.col("part").alias("needed_in"), F.concat(F.array_join(F.slice("labels", 1, F.col("n")), "."), F.lit(".")).alias("key")
    )
    opened = dealt.where("not is_url").join(above, "key").where("part != needed_in").withColumn("part", F.col("needed_in"))
    swept = dealt.union(opened.select(dealt.columns)).groupBy("part").applyInPandas(
        _sweep, "page_id long, host string, path string, rule string, verdict string"
    )
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the standing rules for hosts and language sections."""
    return judge_urls(read_table(spark, root, "pages"), spark.createDataFrame(RULES, RULE_SCHEMA))
