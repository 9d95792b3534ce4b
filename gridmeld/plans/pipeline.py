"""The writing jobs: ingest all feeds into a store, rebuild and export the marts, refresh
changed zone-years.

A store is a folder holding the stored tables (``stored_generation.parquet`` and so on, each
a Parquet folder partitioned by ``source_year``), the hydro caps and the marts
(``fact_grid_demand`` and ``fact_counterfactual``, kept in whole versions and divided by year and
buckets of zones). Reports are read from their own folder.

Every step is safe to rerun after a failure: loads insert only keys not yet stored, so a
repeated or half-finished append is completed without duplicates, and marts change by publishing
a next version. Counts are taken from staged rows before the append, so they never
re-read the table they describe.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.functions.columns import in_years, ntz_literal, utc_now
from gridmeld.operators import data_tests, load, marts
from gridmeld.params import DEFAULT_INGEST, DEFAULT_MODEL, IngestParams, ModelParams
from gridmeld.session import cut_lineage, scratch_path, staged
from gridmeld.sinks import parquet as sink
from gridmeld.sinks.versions import VersionedStore
from gridmeld.sources import landed
from gridmeld.sources.tables import GridTables, read_table, table_path

log = logging.getLogger(__name__)

# Each feed's report table and stored table.
FEED_TABLES = {
    "generation": ("gen_report_days", "stored_generation"),
    "demand": ("demand_report_lines", "stored_demand"),
    "price": ("price_report_lines", "stored_price"),
}

MART = "mart"  # name of the one table in each mart's versions

TESTED_TABLES = ("stored_generation", "stored_demand", "stored_price", "hydro_caps", "fuel_co2_factors")


@dataclass(frozen=True)
class Store:
    """Locations inside a store folder."""

    root: str

    def table(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def fact_grid_demand(self) -> str:
        return f"{self.root.rstrip('/')}/fact_grid_demand"

    @property
    def fact_counterfactual(self) -> str:
        return f"{self.root.rstrip('/')}/fact_counterfactual"

    @property
    def export(self) -> str:
        return f"{self.root.rstrip('/')}/export/fact_counterfactual"

    @property
    def data_tests(self) -> str:
        return f"{self.root.rstrip('/')}/data_tests"

    @property
    def load_reports(self) -> str:
        return f"{self.root.rstrip('/')}/load_reports"


def _year_partitioned(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("datetime"))


def report_tables(spark: SparkSession, reports_root: str) -> dict[str, DataFrame]:
    """The report table of each feed under ``reports_root``."""
    return {feed: read_table(spark, reports_root, report) for feed, (report, _) in FEED_TABLES.items()}


def prepare_load(
    feed: str, reports: DataFrame, stored: DataFrame, params: IngestParams = DEFAULT_INGEST
) -> load.FeedLoad:
    """One feed's load against ``stored``, computed but not written; ``rows`` are the hours to add.

    Parsed rows and verdicts are staged, so each report is parsed once; the new rows are
    staged too, which cuts their lineage to the stored table.
    """
    if feed == "generation":
        found = load.load_generation(reports, stored, params.min_rows, keep=staged)
    elif feed == "demand":
        found = load.load_demand(reports, stored, params.min_rows, keep=staged)
    else:
        found = load.load_price(reports, stored, params, keep=staged)
    found = found.against(load.stored_in_range(stored, found.parsed))
    winners = staged(found.winners.withColumn("loaded_at", utc_now()))
    return replace(found, winners=winners, rows=winners.select(*load.KEY, *found.values, "source_year", "loaded_at"))


def load_feed(
    spark: SparkSession, feed: str, reports: DataFrame, store_root: str, params: IngestParams = DEFAULT_INGEST
) -> load.FeedLoad:
    """Load one feed's reports into its stored table; the result's ``rows`` are the hours added.

    Every file's verdict and counts are added to the store's ``load_reports`` before the hours are
    appended: should the job die in between, the rerun reports the file again, and a file's newest
    report is always right.
    """
    table = FEED_TABLES[feed][1]
    found = prepare_load(feed, reports, read_table(spark, store_root, table), params)
    report = load.file_report(found).withColumn("reported_at", utc_now())
    report.write.mode("append").parquet(Store(store_root).load_reports)
    sink.append_rows(found.rows, Store(store_root).table(table))
    return found


def ingest_feeds(
    spark: SparkSession, reports_root: str, store_root: str, params: IngestParams = DEFAULT_INGEST
) -> DataFrame:
    """Load the three feeds into the store's stored tables and return one summary row per feed."""
    loads = [load_feed(spark, feed, df, store_root, params) for feed, df in report_tables(spark, reports_root).items()]
    return reduce(DataFrame.unionByName, [load.feed_summary(x) for x in loads])


def load_report_files(
    spark: SparkSession, landing_root: str, store_root: str, feeds: tuple[str, ...] = tuple(FEED_TABLES),
    params: IngestParams = DEFAULT_INGEST, model: ModelParams = DEFAULT_MODEL,
) -> DataFrame:
    """The whole load from landed XML and CSV files: store new hours, rebuild and export the mart.

    ``landing_root`` has a folder of labelled files for each feed (see ``sources.landed``). Returns
    each file's verdict and its numbers of hours offered, inserted and skipped.
    """
    loads = [load_feed(spark, feed, landed.read_labelled(spark, feed, f"{landing_root}/{feed}"), store_root, params)
             for feed in feeds]
    build_fact_counterfactual(spark, store_root, store_root, model)
    return reduce(DataFrame.unionByName, [load.file_report(x) for x in loads])


def read_mart(spark: SparkSession, mart_root: str) -> DataFrame:
    """The newest version of a stored mart (``Store.fact_grid_demand`` or ``Store.fact_counterfactual``)."""
    return getattr(VersionedStore(spark, mart_root).tables(), MART)


def build_fact_grid_demand(spark: SparkSession, root: str, mart_root: str | None = None, tables=None) -> DataFrame:
    """Publish a new version of the hourly fact table from the stored tables under ``root``, or ``tables``.

    Readers take the newest version, which holds nothing of the table's earlier contents. Without
    ``mart_root`` it goes to a new folder under the shared checkpoint root.
    """
    t, store = tables or GridTables(spark, root), Store(mart_root or scratch_path(spark, "marts"))
    fact = marts.fact_grid_demand(t.stored_generation, t.stored_demand, t.stored_price)
    return VersionedStore(spark, store.fact_grid_demand).rebuild(MART, fact)


def rebuild_marts(
    spark: SparkSession, root: str, params: ModelParams = DEFAULT_MODEL, mart_root: str | None = None, tables=None
) -> DataFrame:
    """Publish new versions of both fact tables (beside the stored tables, or under ``mart_root``).

    ``tables`` has the stored tables and ``hydro_caps`` as attributes; by default they are read under ``root``.
    """
    store, t = Store(mart_root or root), tables or GridTables(spark, root)
    fact = build_fact_grid_demand(spark, root, store.root, t)
    mart = marts.counterfactual_from_fact(fact, t.hydro_caps, params)
    return VersionedStore(spark, store.fact_counterfactual).rebuild(MART, mart)


def build_fact_counterfactual(
    spark: SparkSession, root: str, mart_root: str | None = None, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """Rebuild both fact tables, export the counterfactual mart and log how many rows that wrote."""
    store = Store(mart_root or scratch_path(spark, "marts"))
    mart = rebuild_marts(spark, root, params, store.root)
    written = export_mart(spark, mart, store.export, stored=True).agg(F.sum("rows_written")).first()[0]
    log.info("exported %d rows to %s", written or 0, store.export)
    return mart


def export_mart(spark: SparkSession, mart: DataFrame, export_root: str, stored: bool = False) -> DataFrame:
    """Publish ``mart`` as a new Parquet version partitioned by year; rows written per year.

    The counts are read back from the published files, so they describe what readers see. A ``stored``
    mart is read from files that are divided by year, and isn't shuffled again.
    """
    sink.publish_version(_year_partitioned(mart), export_root, spread=("zone_id",), in_place=stored)
    return sink.read_published(spark, export_root).groupBy("year").agg(F.count(F.lit(1)).alias("rows_written"))


def ingest_all_feeds_into(
    spark: SparkSession, reports_root: str, store_root: str,
    params: IngestParams = DEFAULT_INGEST, model: ModelParams = DEFAULT_MODEL,
) -> DataFrame:
    """Ingest the three feeds, rebuild both marts and export the counterfactual mart."""
    summary = ingest_feeds(spark, reports_root, store_root, params)
    build_fact_counterfactual(spark, store_root, store_root, model)
    return summary


def read_mart_export(spark: SparkSession, export_root: str, year_from: int = 2015, year_to: int = 2024) -> DataFrame:
    """The newest published export for analysis: calendar parts added, an inclusive year range.

    The range is a filter on the export's ``year`` partition column, so only those year
    folders are read.
    """
    export = sink.read_published(spark, export_root)
    rows = export.where(F.col("year").between(year_from, year_to))
    return rows.select(*marts.MART_COLUMNS, "year", F.month("datetime").alias("month"), F.hour("datetime").alias("hour"))


def export_mart_parquet(spark: SparkSession, root: str, export_root: str | None = None) -> DataFrame:
    """Export the counterfactual mart of the stored tables under ``root``.

    Without ``export_root`` the export goes to a new folder under the shared checkpoint root.
    """
    t = GridTables(spark, root)
    mart = marts.fact_counterfactual(t.stored_generation, t.stored_demand, t.stored_price, t.hydro_caps)
    return export_mart(spark, mart, export_root or scratch_path(spark, "export"))


def touched_zone_years(tables: GridTables, since) -> DataFrame:
    """(zone, year) pairs whose stored generation, demand or price rows loaded after ``since``."""
    parts = [
        df.where(F.col("loaded_at") > ntz_literal(since))
        .select("zone_id", F.year("datetime").alias("year"))
        for df in (tables.stored_generation, tables.stored_demand, tables.stored_price)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def rebuild_zone_years(tables, zone_years: DataFrame, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Counterfactual rows of the given (zone_id, year) pairs, from the stored tables as they now are.

    ``tables`` has the stored tables and ``hydro_caps`` as attributes. The pairs should be checkpointed:
    their range of years prunes the scans, then each table is semi-joined to them.
    """
    first, last = zone_years.agg(F.min("year"), F.max("year")).first()

    def restrict(df: DataFrame) -> DataFrame:
        ranged = df.where(F.lit(False) if first is None else in_years("datetime", first, last))
        same = (ranged["zone_id"] == zone_years["zone_id"]) & (F.year(ranged["datetime"]) == zone_years["year"])
        return ranged.join(zone_years, same, "left_semi")

    stored = (tables.stored_generation, tables.stored_demand, tables.stored_price)
    return marts.fact_counterfactual(*map(restrict, stored), tables.hydro_caps, params)


def refresh_mart_years(
    spark: SparkSession, store_root: str, since, mart_root: str | None = None, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """Rebuild the zone-years whose inputs loaded after ``since``; returns their rows.

    They are published as the mart's next version, which takes over the files of all parts (a year and
    a bucket of zones) without such a zone-year.
    """
    t = GridTables(spark, store_root)
    touched = cut_lineage(touched_zone_years(t, since))
    rebuilt = cut_lineage(rebuild_zone_years(t, touched, params))
    if not touched.isEmpty():
        mart = VersionedStore(spark, mart_root or Store(store_root).fact_counterfactual)
        mart.replace_zone_years(MART, rebuilt, touched)
    return rebuilt


def run_data_tests(spark: SparkSession, root: str, mart_root: str | None = None, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Build both marts, test them and the tables they come from, then export the counterfactual mart.

    The results are stored beside the marts before the export begins, so an export always has its
    test report. Without ``mart_root`` all of it goes to a new folder under the shared checkpoint root.
    """
    t, store = GridTables(spark, root), Store(mart_root or scratch_path(spark, "marts"))
    mart = rebuild_marts(spark, root, params, store.root)
    fact = read_mart(spark, store.fact_grid_demand)
    tables = {name: getattr(t, name) for name in TESTED_TABLES}
    results = data_tests.run_data_tests(tables | {"fact_grid_demand": fact, "fact_counterfactual": mart})
    sink.publish_version(results, store.data_tests, ())
    export_mart(spark, mart, store.export, stored=True)
    return sink.read_published(spark, store.data_tests)
