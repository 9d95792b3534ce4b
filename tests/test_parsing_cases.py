"""Parsing, validation and loading rules on small report files built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gridmeld.operators import load, parse, validate
from gridmeld.params import IngestParams
from gridmeld.schemas import (
    DEMAND_REPORT_LINES, GEN_REPORT_DAYS, PRICE_REPORT_LINES, STORED_DEMAND, STORED_GENERATION,
    STORED_PRICE, TABLE_SCHEMAS,
)

LANDED = dt.datetime(2016, 1, 5, 12, tzinfo=dt.timezone.utc)


def _reading(fuel, output, quality=0):
    return (fuel, None if output == "no value" else (quality, output))


def _day(path, idx, day, hours, zone=1, year=2015, landed=LANDED):
    return (path, idx, zone, year, landed, day, hours)


def _days(spark, rows):
    return spark.createDataFrame(rows, GEN_REPORT_DAYS)


def test_hour_ending_and_fuel_rules(spark):
    hours = [
        (1, [_reading("NUCLEAR", 100), _reading("GAS", 5), _reading("GAS", 7), _reading("gas", 9)]),
        (24, [_reading("OTHER", 50), _reading("HYDRO", "no value"), _reading("WIND", None)]),
        (None, [_reading("NUCLEAR", 1)]),
        (3, None),
    ]
    days = _days(spark, [
        _day("f1", 1, "2015-03-08", hours),
        _day("f1", 1, "2015-03-08", hours),  # the same day element landed twice
        _day("f1", 2, None, [(1, [_reading("NUCLEAR", 1)])]),
        _day("f1", 3, "2015-02-30", [(1, [_reading("NUCLEAR", 1)])]),
    ])
    got = {r["hour_index"]: r for r in parse.generation_hours(days).collect()}
    assert sorted(got) == [1, 2, 4]
    first, last, empty = got[1], got[2], got[4]
    assert first["datetime"] == dt.datetime(2015, 3, 8, 0, 0)
    assert last["datetime"] == dt.datetime(2015, 3, 8, 23, 0)
    assert empty["datetime"] == dt.datetime(2015, 3, 8, 2, 0)  # no daylight-saving shift
    assert (first["nuclear_mw"], first["gas_mw"], first["hydro_mw"]) == (100, 7, 0)
    assert (last["hydro_mw"], last["wind_mw"], last["nuclear_mw"]) == (0, 0, 0)
    assert all(empty[c] == 0 for c in ("nuclear_mw", "gas_mw", "hydro_mw"))

    dropped = parse.dropped_hour_counts(days).collect()[0]
    assert (dropped["day_elements"], dropped["days_dropped"]) == (3, 2)
    assert (dropped["hour_elements"], dropped["hours_dropped"], dropped["hours_kept"]) == (4, 1, 3)

    ignored = parse.ignored_readings(days).collect()[0]
    # readings in hours with an hour: 4 + 3 of day 1, 1 of the invalid-date day
    assert ignored["readings"] == 8
    assert ignored["unknown_fuel"] == 2  # 'gas' and 'OTHER'
    assert ignored["missing_value"] == 2  # HYDRO without value, WIND with NULL output
    assert ignored["overridden"] == 1  # the first GAS

    readings = parse.generation_readings(days).collect()
    # day elements 1 and 3 both have a day; the lower-case and invalid readings are dropped
    assert sorted((r["element_index"], r["hour_index"], r["reading_index"], r["fuel"]) for r in readings) == [
        (1, 1, 1, "NUCLEAR"), (1, 1, 2, "GAS"), (1, 1, 3, "GAS"), (3, 1, 1, "NUCLEAR"),
    ]


def test_daylight_saving_needs_no_time_zone(spark):
    days = _days(spark, [_day("f", 1, "2020-03-08", [(3, [_reading("NUCLEAR", 1)])])])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Toronto", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert parse.generation_hours(days).collect()[0]["datetime"] == dt.datetime(2020, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _lines(spark, schema, path, rows, zone=1, year=2015, landed=LANDED):
    preamble = [("\\\\Zone report",) + (None,) * (len(schema.names) - 6), ("\\\\Period",) + (None,) * (len(schema.names) - 6)]
    header = [("date", "hour") + ("x",) * (len(schema.names) - 7)]
    body = preamble + header + rows
    return spark.createDataFrame(
        [(path, i + 1, zone, year, landed) + tuple(r) for i, r in enumerate(body)], schema
    )


def test_demand_lines(spark):
    rows = [
        ("2015-01-01", "1", "15000", "14000"),
        ("2015-01-01", " 24 ", "15100", "0"),
        ("", "", "", ""),
        ("2015-01-02", "1", "N/A", "14100"),
    ]
    lines = _lines(spark, DEMAND_REPORT_LINES, "d1", rows)
    got = sorted(parse.demand_hours(lines).collect(), key=lambda r: r["line_no"])
    assert len(got) == 3
    assert got[0]["datetime"] == dt.datetime(2015, 1, 1, 0) and got[0]["ontario_demand_mw"] == 14000
    assert got[0]["market_demand_mw"] == 15000 and got[0]["parse_ok"]
    assert got[1]["datetime"] == dt.datetime(2015, 1, 1, 23)
    assert got[2]["market_demand_mw"] is None and not got[2]["parse_ok"]
    verdict = validate.validate_demand(parse.demand_hours(lines), min_rows=1).collect()[0]
    assert verdict["parse_failures"] == 1 and not verdict["accepted"]
    assert verdict["nonpositive_hours"] == 1


def test_all_zero_demand_rejects_but_one_zero_does_not(spark):
    zero = _lines(spark, DEMAND_REPORT_LINES, "z", [("2015-01-01", str(h), "10", "0") for h in (1, 2)])
    one = _lines(spark, DEMAND_REPORT_LINES, "o", [("2015-01-01", "1", "10", "0"), ("2015-01-01", "2", "10", "5")])
    verdicts = {r["file_path"]: r for r in validate.validate_demand(parse.demand_hours(zero.unionByName(one)), 2).collect()}
    assert verdicts["z"]["all_zero"] and not verdicts["z"]["accepted"]
    assert not verdicts["o"]["all_zero"] and verdicts["o"]["accepted"]


def test_prices(spark):
    rows = [
        ("2015-01-01", "1", '1,234.50', "", "", "", "", "", ""),
        ("2015-01-01", "2", "abc", "", "", "", "", "", ""),
        ("2015-01-01", "3", "", "", "", "", "", "", ""),
        ("2015-01-01", "4", "2000.01", "", "", "", "", "", ""),
        ("2015-01-01", "5", "-200.01", "", "", "", "", "", ""),
        ("2015-01-01", "6", "2000.00", "", "", "", "", "", ""),
    ]
    lines = _lines(spark, PRICE_REPORT_LINES, "p1", rows)
    got = {r["line_no"]: r["hoep"] for r in parse.price_hours(lines).collect()}
    assert [got[k] for k in sorted(got)] == [Decimal("1234.5000"), None, None, Decimal("2000.0100"), Decimal("-200.0100"), Decimal("2000.0000")]
    v = validate.validate_price(parse.price_hours(lines), IngestParams(min_rows=6)).collect()[0]
    assert v["warn_high"] and v["warn_low"] and v["accepted"] and v["null_prices"] == 2


def test_row_thresholds(spark):
    def gen_file(path, n_hours, year=2015):
        days = []
        for i in range(n_hours):
            day = dt.date(2015, 1, 1) + dt.timedelta(days=i // 24)
            days.append(_day(path, i + 1, day.isoformat(), [(i % 24 + 1, [_reading("NUCLEAR", 10)])], year=year))
        return days

    days = _days(spark, gen_file("short", 47) + gen_file("ok", 48))
    verdicts = {r["file_path"]: r["accepted"] for r in validate.validate_generation(days, parse.generation_hours(days), 48).collect()}
    assert verdicts == {"short": False, "ok": True}

    def price_file(path, n, year):
        return _lines(spark, PRICE_REPORT_LINES, path, [("2025-01-01", str(h + 1), "10", "", "", "", "", "", "") for h in range(n)], year=year)

    lines = price_file("p2025", 3, 2025).unionByName(price_file("p2024", 3, 2024))
    params = IngestParams(min_rows=4, min_rows_2025=3)
    verdicts = {r["file_path"]: r["accepted"] for r in validate.validate_price(parse.price_hours(lines), params).collect()}
    assert verdicts == {"p2025": True, "p2024": False}


def test_first_write_wins_and_stored_rows_stay(spark):
    ts = "2015-01-01"
    early = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc)
    days = _days(spark, [
        _day("rev1", 1, ts, [(1, [_reading("NUCLEAR", 5)]), (2, [_reading("NUCLEAR", 6)])], landed=early),
        _day("rev2", 1, ts, [(1, [_reading("NUCLEAR", 7)]), (3, [_reading("NUCLEAR", 8)])], landed=late),
        _day("rev1", 2, ts, [(2, [_reading("NUCLEAR", 9)])], landed=early),
    ])
    stored = spark.createDataFrame(
        [(1, dt.datetime(2015, 1, 1, 2), 1, 1, 1, 1, 1, 1, 2015, dt.datetime(2015, 12, 1))], STORED_GENERATION
    )
    fl = load.load_generation(days, stored, min_rows=1)
    got = {r["datetime"].hour: (r["nuclear_mw"], r["file_path"]) for r in fl.winners.collect()}
    assert got == {0: (5, "rev1"), 1: (6, "rev1")}
    none = [spark.createDataFrame([], TABLE_SCHEMAS[x]) for x in ("demand_report_lines", "price_report_lines", "stored_demand", "stored_price")]
    counted = load.load_report(days, *none[:2], stored, *none[2:], IngestParams(min_rows=1))
    report = {r["file_path"]: (r["offered"], r["inserted"], r["skipped"]) for r in counted.collect()}
    assert report == {"rev1": (3, 2, 1), "rev2": (2, 0, 2)}
    rerun_stored = stored.unionByName(fl.rows.select(*STORED_GENERATION.names))
    assert load.load_generation(days, rerun_stored, min_rows=1).rows.count() == 0


def test_demand_and_price_loads_skip_stored_keys(spark):
    lines = _lines(spark, DEMAND_REPORT_LINES, "d", [("2015-01-01", "1", "10", "9"), ("2015-01-01", "2", "10", "8")])
    stored = spark.createDataFrame([(1, dt.datetime(2015, 1, 1, 0), 1, 1, 2015, dt.datetime(2015, 2, 1))], STORED_DEMAND)
    rows = load.load_demand(lines, stored, min_rows=2).rows.collect()
    assert [(r["datetime"].hour, r["ontario_demand_mw"]) for r in rows] == [(1, 8)]
    plines = _lines(spark, PRICE_REPORT_LINES, "p", [("2015-01-01", "1", "N/A", "", "", "", "", "", "")])
    empty = spark.createDataFrame([], STORED_PRICE)
    prows = load.load_price(plines, empty, IngestParams(min_rows=1)).rows.collect()
    assert len(prows) == 1 and prows[0]["hoep"] is None


def test_hours_and_readings_never_move(spark):
    """Reports are brought together whole, before they are taken apart, and no step needs another shuffle."""
    import contextlib
    import io

    days = spark.createDataFrame([], GEN_REPORT_DAYS)
    lines = spark.createDataFrame([], PRICE_REPORT_LINES)
    for rows in (parse.generation_hours(days), parse.generation_readings(days), validate.validate_price(parse.price_hours(lines))):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            rows.explain()
        steps = plan.getvalue().splitlines()
        moved = [i for i, step in enumerate(steps) if "Exchange" in step]
        assert len(moved) == 1
        assert not any("Generate" in step or "Aggregate" in step for step in steps[moved[0]:])


def test_reports_keep_their_partitions(spark):
    """Small compressed partitions aren't merged: their rows are many times as long in memory."""
    lines = _lines(spark, PRICE_REPORT_LINES, "p", [("2015-01-01", "1", "5", "", "", "", "", "", "")])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parse.price_hours(lines).rdd.getNumPartitions() == n > 1
    offers = load.first_wins(parse.price_hours(lines), ("source_year", "landed_at", "file_path", "line_no"), ("hoep",))
    assert offers.rdd.getNumPartitions() == n
