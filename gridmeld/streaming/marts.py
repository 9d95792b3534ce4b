"""Keeping the counterfactual mart and the monthly summary current as stored rows arrive.

The three stored tables are read as file streams. A micro-batch only names what changed: the
(zone, year) pairs of its rows. Those zone-years are rebuilt from the stored tables as they now
are and published as the result's next version, so a price or demand row arriving after its hour's
generation updates that hour, and the result after all input is the full batch build whatever
the arrival order or micro-batch boundaries. Replaying a micro-batch rebuilds the same rows.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmeld.operators import marts, rollups
from gridmeld.params import DEFAULT_MODEL, ModelParams
from gridmeld.plans import pipeline
from gridmeld.schemas import TABLE_SCHEMAS
from gridmeld.session import cut_lineage
from gridmeld.sinks.versions import VersionedStore

STORED = ("stored_generation", "stored_demand", "stored_price")


def _touched_stream(spark: SparkSession, stored_paths: dict[str, str], max_files: int | None) -> DataFrame:
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    parts = [
        reader.schema(TABLE_SCHEMAS[name]).parquet(stored_paths[name])
        .select("zone_id", F.year("datetime").alias("year"))
        for name in STORED
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _rebuilt(
    spark: SparkSession, stored_paths: dict[str, str], caps: DataFrame, touched: DataFrame, params: ModelParams
) -> DataFrame:
    """Counterfactual rows of the given zone-years, from the stored tables as they are now."""
    stored = {name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(stored_paths[name]) for name in STORED}
    return pipeline.rebuild_zone_years(SimpleNamespace(**stored, hydro_caps=caps), touched, params)


def start_counterfactual_stream(
    spark: SparkSession,
    stored_paths: dict[str, str],
    caps: DataFrame,
    mart_path: str,
    checkpoint_path: str,
    params: ModelParams = DEFAULT_MODEL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the mart at ``mart_path`` from stored-table streams; ``pipeline.read_mart`` reads it."""
    touched = _touched_stream(spark, stored_paths, max_files_per_trigger)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        keys = cut_lineage(batch.distinct())
        rows = _rebuilt(spark, stored_paths, caps, keys, params)
        VersionedStore(spark, mart_path).replace_zone_years(pipeline.MART, rows, keys)

    return _start(touched, each_batch, checkpoint_path, available_now, "counterfactual")


def start_monthly_summary_stream(
    spark: SparkSession,
    stored_paths: dict[str, str],
    caps: DataFrame,
    summary_path: str,
    checkpoint_path: str,
    params: ModelParams = DEFAULT_MODEL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the monthly summary at ``summary_path`` for the analysis years; ``pipeline.read_mart`` reads it."""
    touched = _touched_stream(spark, stored_paths, max_files_per_trigger).where(
        F.col("year").between(params.year_from, params.year_to)
    )

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        keys = cut_lineage(batch.distinct())
        rows = marts.with_calendar(_rebuilt(spark, stored_paths, caps, keys, params))
        VersionedStore(spark, summary_path).replace_zone_years(pipeline.MART, rollups.monthly_summary(rows), keys)

    return _start(touched, each_batch, checkpoint_path, available_now, "monthly_summary")


def _start(stream: DataFrame, fn, checkpoint_path: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()
