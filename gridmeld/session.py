"""Session-level helpers: the shared checkpoint folder and tables staged in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables, visible to every executor.

    It is ``spark.checkpoint.dir``, or a folder under the warehouse where that is unset. Scratch
    files stay until the folder is cleaned; ``spark.cleaner.referenceTracking.cleanCheckpoints``
    lets Spark drop finished checkpoints by itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(configured or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/gridmeld-{name}-{uuid.uuid4().hex}"


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in ``spark.sql.shuffle.partitions`` partitions.

    Spark keeps a number that is given. It would otherwise merge partitions up to a size that it measures
    compressed; report rows are many times as long in memory, and tasks would need gigabytes or spill.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared scratch folder and read it back.

    Cuts lineage like a checkpoint, in a fraction of its space; later reads prune columns and know the
    table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
