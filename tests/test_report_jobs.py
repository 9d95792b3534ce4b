"""Loads from landed files, corrections, the outage backtest and the dashboard, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from gridmeld.operators import fleet
from gridmeld.params import IngestParams
from gridmeld.plans import corrections, dashboard, marts, pipeline
from gridmeld.schemas import TABLE_SCHEMAS
from gridmeld.sources.tables import read_table, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SHORT = IngestParams(min_rows=2, min_rows_2025=2)
THEN = dt.datetime(2020, 1, 1)


def make_store(spark, generation=(), demand=(), price=()) -> str:
    root = tempfile.mkdtemp(prefix="gridmeld-store-")
    tables = {"stored_generation": generation, "stored_demand": demand, "stored_price": price, "hydro_caps": ()}
    for name, rows in tables.items():
        df = spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])
        writer = df.write.partitionBy("source_year") if "source_year" in df.columns else df.write
        writer.parquet(table_path(root, name))
    return root


def land(root: str, feed: str, name: str, text: str, landed_at: str = "2021-01-01 00:00:00") -> None:
    labels = {"file_path": name, "zone_id": "7", "source_year": "2020", "landed_at": landed_at}
    folder = os.path.join(root, feed, *[f"{k}={quote(v, safe='')}" for k, v in labels.items()])
    os.makedirs(folder)
    with open(os.path.join(folder, "report.txt"), "w") as file:
        file.write(text)


def xml_hour(hour: int, nuclear: int) -> str:
    reading = f"<Fuel>NUCLEAR</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>{nuclear}</Output></EnergyValue>"
    return f"<HourlyData><Hour>{hour}</Hour><FuelTotal>{reading}</FuelTotal></HourlyData>"


@pytest.fixture(scope="module")
def landing() -> str:
    root = tempfile.mkdtemp(prefix="gridmeld-landing-")
    day = f"<DailyData><Day>2020-03-01</Day>{xml_hour(1, 50)}{xml_hour(2, 60)}</DailyData>"
    land(root, "generation", "a/first.xml", f"<Report>{day}</Report>")
    land(root, "generation", "a/short.xml", f"<Report><DailyData><Day>2020-04-01</Day>{xml_hour(1, 9)}</DailyData></Report>")
    land(root, "demand", "d.csv", "\\\\made up\nDate,Hour,M,O\n2020-03-01,1,110,100\n2020-03-01,2,210,200\n")
    land(root, "demand", "empty.csv", "\\\\made up\nDate,Hour,M,O\n")
    land(root, "price", "p.csv", '2020-03-01,1,"1,000.50",,,,,,\n2020-03-01,2,20,,,,,,\n')
    return root


def test_landed_files_reach_the_marts_once(spark, landing):
    store = make_store(spark)
    report = pipeline.load_report_files(spark, landing, store, params=SHORT)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("demand", "d.csv", 7, 2020, True, 2, 2, 0),
        ("demand", "empty.csv", 7, 2020, False, 0, 0, 0),
        ("generation", "a/first.xml", 7, 2020, True, 2, 2, 0),
        ("generation", "a/short.xml", 7, 2020, False, 1, 0, 0),
        ("price", "p.csv", 7, 2020, True, 2, 2, 0),
    ]
    mart = pipeline.read_mart_export(spark, pipeline.Store(store).export)
    got = sorted(tuple(r) for r in mart.select("nuclear_mw", "ontario_demand_mw", F.col("actual_price").cast("double")).collect())
    assert got == [(50, 100, 1000.5), (60, 200, 20.0)]
    again = pipeline.load_report_files(spark, landing, store, params=SHORT)
    assert again.agg(F.sum("inserted"), F.sum("skipped")).first() == (0, 6)
    assert spark.read.parquet(pipeline.Store(store).load_reports).count() == 10


def test_one_feed_alone(spark, landing):
    store = make_store(spark)
    report = pipeline.load_report_files(spark, landing, store, feeds=("price",), params=SHORT)
    assert [r["feed"] for r in report.collect()] == ["price"]
    assert read_table(spark, store, "stored_price").count() == 2
    assert read_table(spark, store, "stored_demand").count() == 0


def price_lines(spark, *issues):
    """Price reports of one zone: (file, day it landed, {hour: price text})."""
    rows = [
        (name, n, 7, 2020, landed, "2020-03-01", str(hour), price, *[None] * 6)
        for name, landed, hours in issues for n, (hour, price) in enumerate(hours.items())
    ]
    schema = TABLE_SCHEMAS["price_report_lines"]
    names = ("file_path", "line_no", "zone_id", "source_year", "landed_at", *[c for c in schema.names if c.startswith("col_")])
    rows = [tuple(dict(zip(names, r))[c] for c in schema.names) for r in rows]
    return spark.createDataFrame(rows, schema)


def test_backtest_compares_predicted_and_observed_rise(spark):
    rows = spark.createDataFrame(
        [(1, 2015, 100, 40.0, 20.0), (1, 2015, 100, None, None), (1, 2016, 75, 5.0, 28.0), (1, 2017, 10, 1.0, 99.0),
         (2, 2015, 0, None, None)],
        "zone_id long, year int, nuclear_mw int, price_delta double, actual_price double",
    )
    outages = spark.createDataFrame(
        [(1, 1, "A", 2016, 2017), (2, 1, "B", 2017, 2018), (3, 2, "C", 2030, 2031), (4, 9, "D", 2015, 2016)],
        "outage_id long, zone_id long, unit string, start_year int, end_year int",
    )
    got = {r[0]: tuple(r)[3:] for r in fleet.model_backtest(rows, outages).collect()}
    assert set(got) == {1, 2, 3}  # zone 9 has no hours
    assert got[1] == pytest.approx((1, 2, 25.0, 10.0, 8.0, 25.0))
    assert got[2] == pytest.approx((1, 2, 90.0, 36.0, 79.0, -100 * 43 / 79))
    assert got[3] == (0, 1, None, None, None, None)


@pytest.mark.parametrize("name", ["annual_summary", "hourly_price_distribution", "nuclear_share", "scenario_kpis"])
def test_dashboard_figures_equal_the_reports(spark, published, name):
    alone = dashboard.figures(name, getattr(marts, name)(spark, data_dir("sf0.1")))
    assert alone.count() > 0
    assert_same_rows(published.where(F.col("report") == name), [tuple(r) for r in alone.collect()])


@pytest.fixture(scope="module")
def published(spark):
    return dashboard.publish_dashboard(spark, data_dir("sf0.1"))
