"""Readers of the grid tables under one root folder, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeld.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder ``<root>/<name>.parquet``)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class GridTables:
    """Lazy access to the tables of one store: ``GridTables(spark, root).stored_generation``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
