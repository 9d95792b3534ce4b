"""Parsing, validation, loading and audit jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from gridmeld.plans import ingest as plans
from gridmeld.plans import ingest_sql as sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "generation_hours": (plans.generation_hours, sql.GENERATION_HOURS_SQL),
    "generation_readings": (plans.generation_readings, sql.GENERATION_READINGS_SQL),
    "dropped_hour_counts": (plans.dropped_hour_counts, sql.DROPPED_HOUR_COUNTS_SQL),
    "ignored_readings": (plans.ignored_readings, sql.IGNORED_READINGS_SQL),
    "demand_hours": (plans.demand_hours, sql.DEMAND_HOURS_SQL),
    "price_hours": (plans.price_hours, sql.PRICE_HOURS_SQL),
    "validate_generation": (plans.validate_generation, sql.validate_generation_sql()),
    "validate_demand": (plans.validate_demand, sql.validate_demand_sql()),
    "validate_price": (plans.validate_price, sql.validate_price_sql()),
    "ingest_generation": (plans.ingest_generation, sql.ingest_generation_sql()),
    "ingest_demand": (plans.ingest_demand, sql.ingest_demand_sql()),
    "ingest_price": (plans.ingest_price, sql.ingest_price_sql()),
    "load_report": (plans.load_report, sql.LOAD_REPORT_SQL),
    "ingest_all_feeds": (plans.ingest_summary, sql.INGEST_ALL_FEEDS_SQL),
    "ignored_corrections": (plans.ignored_corrections, sql.IGNORED_CORRECTIONS_SQL),
    "off_year_rows": (plans.off_year_rows, sql.OFF_YEAR_ROWS_SQL),
    "late_landings": (plans.late_landings, sql.LATE_LANDINGS_SQL),
    "price_bound_warnings": (plans.price_bound_warnings, sql.PRICE_BOUND_WARNINGS_SQL),
    "report_availability": (plans.report_availability, sql.REPORT_AVAILABILITY_SQL),
}

FOLDERS = ("sf0.01", "odd", "sf0.1")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    job, statement = CASES[name]
    df = job(spark, root)
    cols = [c for c in df.columns if c != "loaded_at"]
    assert_same_rows(df, duck_rows(duck_for(root), statement, cols), columns=cols)


@pytest.mark.parametrize("min_rows", [3000, 8760])
def test_loads_follow_thresholds(spark, min_rows):
    root = data_dir("odd")
    con = duck_for(root)
    for job, statement in (
        (plans.ingest_generation, sql.ingest_generation_sql(min_rows)),
        (plans.ingest_demand, sql.ingest_demand_sql(min_rows)),
    ):
        df = job(spark, root, min_rows)
        cols = [c for c in df.columns if c != "loaded_at"]
        assert_same_rows(df, duck_rows(con, statement, cols), columns=cols)
