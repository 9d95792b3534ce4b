"""Continuous loading of landed report files into the stored tables.

Report rows land as Parquet files, and a report may land in several of them. Once all of it is there,
it is announced: one record names the report and the Parquet files that hold it. The stream reads
these announcements, so a report is loaded whole, in one micro-batch, and never judged by a part of
its rows. A micro-batch opens only the files of its own reports, however much has landed before.

Its reports go through the batch load of the feed: parse, validate each report whole, drop rejected
ones, insert only keys not stored yet. Progress lives in the checkpoint folder, so a stopped job
resumes with the next unread announcement. A micro-batch replayed after a failure re-checks the
stored keys and appends only what is still missing, so every hour is inserted at most once. Only
stored rows inside the batch's datetime range are read for that check, so Parquet skips the rest of
the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmeld.operators import load
from gridmeld.params import DEFAULT_INGEST, IngestParams
from gridmeld.schemas import TABLE_SCHEMAS
from gridmeld.session import cut_lineage, staged
from gridmeld.sinks import parquet as sink

FEEDS = {
    "generation": ("gen_report_days", "stored_generation"),
    "demand": ("demand_report_lines", "stored_demand"),
    "price": ("price_report_lines", "stored_price"),
}
ANNOUNCEMENT = "file_path STRING, parts ARRAY<STRING>"


def _feed_load(feed: str, batch: DataFrame, stored: DataFrame, params: IngestParams) -> load.FeedLoad:
    """The feed's load of one micro-batch, with parsed rows and verdicts staged."""
    if feed == "generation":
        return load.load_generation(batch, stored, params.min_rows, keep=staged)
    if feed == "demand":
        return load.load_demand(batch, stored, params.min_rows, keep=staged)
    return load.load_price(batch, stored, params, keep=staged)


def announce_reports(spark: SparkSession, feed: str, folders: list[str], announcements: str) -> None:
    """Announce every report of ``feed`` with rows in ``folders``, which now hold all of them."""
    landed = spark.read.schema(TABLE_SCHEMAS[FEEDS[feed][0]]).parquet(*folders)
    parts = landed.select("file_path", F.col("_metadata.file_path").alias("part")).distinct()
    parts.groupBy("file_path").agg(F.collect_list("part").alias("parts")).write.mode("append").json(announcements)


def announced_rows(spark: SparkSession, feed: str, batch: DataFrame) -> DataFrame:
    """All rows of the reports that ``batch`` announces, from the files named for them."""
    schema = TABLE_SCHEMAS[FEEDS[feed][0]]
    parts = [r["part"] for r in batch.select(F.explode("parts").alias("part")).distinct().collect()]  # paths, as any scan lists them
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts).join(batch.select("file_path").distinct(), "file_path", "left_semi")


def load_batch(
    spark: SparkSession, feed: str, batch: DataFrame, stored_path: str, params: IngestParams = DEFAULT_INGEST
) -> int:
    """Load the reports that ``batch`` announces into ``stored_path``; the number of hours added."""
    stored = spark.read.schema(TABLE_SCHEMAS[FEEDS[feed][1]]).parquet(stored_path)
    fl = _feed_load(feed, announced_rows(spark, feed, cut_lineage(batch)), stored, params)
    new_rows = staged(fl.against(load.stored_in_range(stored, fl.parsed)).rows)
    sink.append_rows(new_rows, stored_path)
    return new_rows.count()


def start_feed_stream(
    spark: SparkSession,
    feed: str,
    announcements: str,
    stored_path: str,
    checkpoint_path: str,
    params: IngestParams = DEFAULT_INGEST,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the ``feed`` reports announced in the folder ``announcements`` into ``stored_path``.

    ``available_now`` processes what has been announced and stops; otherwise the query keeps running.
    """
    reader = spark.readStream.schema(ANNOUNCEMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = reader.json(announcements)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        load_batch(spark, feed, batch, stored_path, params)

    writer = reports.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"load_{feed}").start()
