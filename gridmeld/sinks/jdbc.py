"""Relational database hand-off: append stored tables to, and read marts back from, a database
reached over JDBC. Nothing here starts a database; callers pass the URL of one they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append ``df`` to ``table``; each task writes its rows in batches of ``batch_size``."""
    out = df if partitions is None else df.repartition(partitions)
    opts = {"batchsize": str(batch_size), **(properties or {})}
    out.write.mode("append").jdbc(url, table, properties=opts)


def read_table(
    spark: SparkSession, url: str, table: str, partition_column: str | None = None,
    lower: int | None = None, upper: int | None = None, partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (or a parenthesised query), split into ``partitions`` ranges of a numeric
    or date column when one is given, with zone-free timestamps."""
    opts = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=opts)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=opts,
    )
