"""Jobs over the landed report tables: parsing, validation, loading and audits.

Each takes a session and the folder holding the tables and returns a lazy DataFrame; nothing
is written. The writing side (append to the stored tables, rebuild, export) is in
``gridmeld.plans.pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeld.operators import audits, fleet, load, marts, parse, validate
from gridmeld.params import DEFAULT_INGEST, IngestParams
from gridmeld.sources.tables import GridTables


def generation_readings(spark: SparkSession, root: str) -> DataFrame:
    return parse.generation_readings(GridTables(spark, root).gen_report_days)


def generation_hours(spark: SparkSession, root: str) -> DataFrame:
    return parse.generation_hours(GridTables(spark, root).gen_report_days)


def dropped_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return parse.dropped_hour_counts(GridTables(spark, root).gen_report_days)


def ignored_readings(spark: SparkSession, root: str) -> DataFrame:
    return parse.ignored_readings(GridTables(spark, root).gen_report_days)


def demand_hours(spark: SparkSession, root: str) -> DataFrame:
    return parse.demand_hours(GridTables(spark, root).demand_report_lines)


def price_hours(spark: SparkSession, root: str) -> DataFrame:
    return parse.price_hours(GridTables(spark, root).price_report_lines)


def validate_generation(spark: SparkSession, root: str, min_rows: int = DEFAULT_INGEST.min_rows) -> DataFrame:
    days = GridTables(spark, root).gen_report_days
    return validate.validate_generation(days, parse.generation_hours(days), min_rows)


def validate_demand(spark: SparkSession, root: str, min_rows: int = DEFAULT_INGEST.min_rows) -> DataFrame:
    return validate.validate_demand(demand_hours(spark, root), min_rows)


def validate_price(spark: SparkSession, root: str, params: IngestParams = DEFAULT_INGEST) -> DataFrame:
    return validate.validate_price(price_hours(spark, root), params)


def generation_load(spark: SparkSession, root: str, min_rows: int = DEFAULT_INGEST.min_rows, keep=None) -> load.FeedLoad:
    t = GridTables(spark, root)
    return load.load_generation(t.gen_report_days, t.stored_generation, min_rows, **_keep(keep))


def demand_load(spark: SparkSession, root: str, min_rows: int = DEFAULT_INGEST.min_rows, keep=None) -> load.FeedLoad:
    t = GridTables(spark, root)
    return load.load_demand(t.demand_report_lines, t.stored_demand, min_rows, **_keep(keep))


def price_load(spark: SparkSession, root: str, params: IngestParams = DEFAULT_INGEST, keep=None) -> load.FeedLoad:
    t = GridTables(spark, root)
    return load.load_price(t.price_report_lines, t.stored_price, params, **_keep(keep))


def _keep(keep) -> dict:
    return {} if keep is None else {"keep": keep}


def ingest_generation(spark: SparkSession, root: str, min_rows: int = DEFAULT_INGEST.min_rows) -> DataFrame:
    """New stored_generation rows: hours of accepted files not stored yet, first offer wins."""
    return generation_load(spark, root, min_rows).rows


def ingest_demand(spark: SparkSession, root: str, min_rows: int = DEFAULT_INGEST.min_rows) -> DataFrame:
    return demand_load(spark, root, min_rows).rows


def ingest_price(spark: SparkSession, root: str, params: IngestParams = DEFAULT_INGEST) -> DataFrame:
    return price_load(spark, root, params).rows


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted file of each feed: rows offered, inserted and skipped. Each report is parsed once."""
    t = GridTables(spark, root)
    return load.load_report(
        t.gen_report_days, t.demand_report_lines, t.price_report_lines, t.stored_generation, t.stored_demand, t.stored_price
    )


def ingest_summary(spark: SparkSession, root: str, params: IngestParams = DEFAULT_INGEST) -> DataFrame:
    """One row per feed: batches, rejected batches, rows offered and rows that would be inserted."""
    loads = (
        generation_load(spark, root, params.min_rows),
        demand_load(spark, root, params.min_rows),
        price_load(spark, root, params),
    )
    parts = [load.feed_summary(f) for f in loads]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    g = generation_load(spark, root)
    return audits.ignored_corrections(g.parsed, t.stored_generation, g.winners)


def _feed_rows(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return audits.feed_rows(
        parse.generation_hour_times(t.gen_report_days),
        parse.demand_hours(t.demand_report_lines),
        parse.price_hours(t.price_report_lines),
    )


def off_year_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.off_year_rows(_feed_rows(spark, root))


def late_landings(spark: SparkSession, root: str, min_days: int = 30) -> DataFrame:
    return audits.late_landings(_feed_rows(spark, root), min_days)


def price_bound_warnings(spark: SparkSession, root: str) -> DataFrame:
    return audits.price_bound_warnings(price_hours(spark, root))


def report_availability(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return audits.report_availability(
        validate.report_files(t.gen_report_days),
        validate.report_files(t.demand_report_lines),
        validate.report_files(t.price_report_lines),
    )


def model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed price rise per nuclear outage, over the stored and the landed hours."""
    t = GridTables(spark, root)
    history = [
        stored.unionByName(new) for stored, new in (
            (t.stored_generation, ingest_generation(spark, root)),
            (t.stored_demand, ingest_demand(spark, root)),
            (t.stored_price, ingest_price(spark, root)),
        )
    ]
    return fleet.model_backtest(marts.analysis_rows(*history, t.hydro_caps), t.unit_outages)
