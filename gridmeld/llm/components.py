"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.session import staged


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    ``links`` holds (a, b) with a > b. With ``both_ways`` a node moves its larger neighbours,
    otherwise itself and its smaller ones. The minimum is a partial aggregate. It is staged, because
    Spark splits the rows of one key over several tasks only if neither side of the join is still
    being aggregated; so a node with millions of neighbours needs no task of its own.
    """
    around = links.union(links.select("b", "a")) if both_ways else links
    around = around.toDF("node", "other")
    least = staged(around.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    met = around.join(least, "node")
    if both_ways:
        moved = met.where("other > node").select(F.col("other").alias("a"), F.least("least", "node").alias("b"))
    else:
        moved = met.where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``: two BIGINT columns of linked node ids.

    ``component`` is the smallest node reachable. Nodes without a link to another node are
    absent. Null ids and self-links are ignored; repeated links count once.
    """
    a, b = links.columns
    now = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct(),
        "links",
    )
    mark = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    before, after = None, now.agg(mark).first()[0]
    while after != before and after["n"]:
        now = staged(_star(_star(now, True), False), "links")
        before, after = after, now.agg(mark).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
