"""Streaming loads and stream-maintained marts: results equal the batch jobs whatever the
micro-batch boundaries, stops and restarts, or the order in which tables arrive."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from gridmeld.operators import marts, rollups
from gridmeld.params import IngestParams
from gridmeld.plans import ingest, pipeline
from gridmeld.schemas import DEMAND_REPORT_LINES, STORED_DEMAND, STORED_PRICE
from gridmeld.sources.tables import read_table
from gridmeld.streaming import loaders
from gridmeld.streaming import marts as stream_marts
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _land(spark, feed, df, announcements):
    """Land rows in a new folder and announce their reports."""
    folder = tempfile.mkdtemp(prefix="landing-") + "/rows"
    df.write.parquet(folder)
    loaders.announce_reports(spark, feed, [folder], announcements)


def _land_files_in_order(spark, df, announcements, paths):
    for p in paths:
        _land(spark, "generation", df.where(F.col("file_path") == p).coalesce(1), announcements)


def _copy(spark, df, folder, partition_by=("source_year",)):
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)


def test_generation_stream_survives_restart(spark):
    root = data_dir("odd")
    days = read_table(spark, root, "gen_report_days")
    order = [r["file_path"] for r in days.groupBy("file_path").agg(F.min("landed_at").alias("t")).orderBy("t", "file_path").collect()]
    landing = tempfile.mkdtemp(prefix="announced-")
    stored = tempfile.mkdtemp(prefix="stored-") + "/stored_generation"
    checkpoint = tempfile.mkdtemp(prefix="cp-")
    initial = read_table(spark, root, "stored_generation")
    _copy(spark, initial, stored)

    half = len(order) // 2
    _land_files_in_order(spark, days, landing, order[:half])
    loaders.start_feed_stream(spark, "generation", landing, stored, checkpoint, max_files_per_trigger=1).awaitTermination()
    _land_files_in_order(spark, days, landing, order[half:])
    loaders.start_feed_stream(spark, "generation", landing, stored, checkpoint, max_files_per_trigger=2).awaitTermination()
    # a third start finds nothing new
    loaders.start_feed_stream(spark, "generation", landing, stored, checkpoint).awaitTermination()

    after = spark.read.parquet(stored)
    appended = after.join(initial.select("zone_id", "datetime"), ["zone_id", "datetime"], "left_anti")
    cols = ["zone_id", "datetime", "nuclear_mw", "gas_mw", "hydro_mw", "wind_mw", "solar_mw", "biofuel_mw", "source_year"]
    batch = ingest.ingest_generation(spark, root).select(*cols)
    assert_same_rows(appended.select(*cols), [tuple(r) for r in batch.collect()])


def test_a_report_in_pieces_is_judged_whole_and_only_its_files_are_read(spark):
    landing, announcements = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="announced-")
    checkpoint, stored = tempfile.mkdtemp(prefix="cp-"), tempfile.mkdtemp(prefix="stored-") + "/stored_demand"
    spark.createDataFrame([], STORED_DEMAND).write.parquet(stored)
    two = IngestParams(min_rows=2, min_rows_2025=2)

    def land(name, piece, *hours):  # made-up lines; an hour that isn't a number rejects the report
        then = dt.datetime(2021, 1, 1)
        rows = [(name, k, 7, 2020, then, "2020-03-01", h, "90", "80") for k, h in enumerate(hours, 10 * piece)]
        spark.createDataFrame(rows, DEMAND_REPORT_LINES).coalesce(1).write.parquet(f"{landing}/{name}-{piece}")
        return f"{landing}/{name}-{piece}"

    def run():
        loaders.start_feed_stream(spark, "demand", announcements, stored, checkpoint, two).awaitTermination()
        return spark.read.parquet(stored).count()

    pieces = [land("bad", 1, "1", "2")]
    assert run() == 0  # enough rows, but not announced
    pieces.append(land("bad", 2, "3", "x"))
    loaders.announce_reports(spark, "demand", pieces, announcements)
    assert run() == 0
    good = [land("good", 1, "1"), land("good", 2, "2", "3")]
    loaders.announce_reports(spark, "demand", good, announcements)
    assert run() == 3 and run() == 3
    batch = spark.read.schema(loaders.ANNOUNCEMENT).json(announcements).where("file_path = 'good'")
    opened = loaders.announced_rows(spark, "demand", batch).inputFiles()
    assert sum("good-" in x for x in opened) == 2 and not any("bad-" in x for x in opened)


def test_demand_and_price_streams_match_batch_loads(spark):
    root = data_dir("odd")
    for feed, report, stored_name, batch_job in (
        ("demand", "demand_report_lines", "stored_demand", ingest.ingest_demand),
        ("price", "price_report_lines", "stored_price", ingest.ingest_price),
    ):
        lines = read_table(spark, root, report)
        announcements = tempfile.mkdtemp(prefix="announced-")
        stored = tempfile.mkdtemp(prefix="stored-") + f"/{stored_name}"
        initial = read_table(spark, root, stored_name)
        _copy(spark, initial, stored)
        _land(spark, feed, lines.repartition(3), announcements)
        q = loaders.start_feed_stream(spark, feed, announcements, stored, tempfile.mkdtemp(prefix="cp-"), max_files_per_trigger=1)
        q.awaitTermination()
        appended = spark.read.parquet(stored).join(initial.select("zone_id", "datetime"), ["zone_id", "datetime"], "left_anti")
        batch = batch_job(spark, root)
        cols = [c for c in batch.columns if c != "loaded_at"]
        assert_same_rows(appended.select(*cols), [tuple(r) for r in batch.select(*cols).collect()])


def test_mart_stream_updates_hours_whose_price_and_demand_arrive_late(spark):
    root = data_dir("odd")
    folders = {n: tempfile.mkdtemp(prefix=f"{n}-") for n in stream_marts.STORED}
    caps = read_table(spark, root, "hydro_caps")
    mart_path = tempfile.mkdtemp(prefix="mart-") + "/mart"
    summary_path = tempfile.mkdtemp(prefix="summary-") + "/summary"
    cp_mart, cp_summary = tempfile.mkdtemp(prefix="cp-"), tempfile.mkdtemp(prefix="cp-")

    def run():
        stream_marts.start_counterfactual_stream(spark, folders, caps, mart_path, cp_mart, max_files_per_trigger=1).awaitTermination()
        stream_marts.start_monthly_summary_stream(spark, folders, caps, summary_path, cp_summary).awaitTermination()

    gen = read_table(spark, root, "stored_generation")
    _copy(spark, gen, folders["stored_generation"])
    # demand and price need at least an empty file each before the first start
    _copy(spark, spark.createDataFrame([], STORED_DEMAND), folders["stored_demand"])
    _copy(spark, spark.createDataFrame([], STORED_PRICE), folders["stored_price"])
    run()
    early = pipeline.read_mart(spark, mart_path)
    assert early.where(F.col("ontario_demand_mw").isNotNull()).count() == 0

    _copy(spark, read_table(spark, root, "stored_demand"), folders["stored_demand"])
    _copy(spark, read_table(spark, root, "stored_price"), folders["stored_price"])
    run()

    t = {n: read_table(spark, root, n) for n in stream_marts.STORED}
    full = marts.fact_counterfactual(t["stored_generation"], t["stored_demand"], t["stored_price"], caps)
    got = pipeline.read_mart(spark, mart_path).select(*marts.MART_COLUMNS)
    assert_same_rows(got, [tuple(r) for r in full.collect()])

    monthly = rollups.monthly_summary(marts.with_calendar(marts.restrict_years(full, 2015, 2024)))
    cols = monthly.columns
    assert_same_rows(pipeline.read_mart(spark, summary_path).select(*cols), [tuple(r) for r in monthly.collect()])
