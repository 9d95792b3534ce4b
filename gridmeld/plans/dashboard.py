"""The dashboard's figures: one export of the mart, its summary cells, and every page's report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeld.operators import profiles, rollups, scenarios
from gridmeld.operators.measures import CELLS, summary_cells
from gridmeld.plans import pipeline
from gridmeld.session import scratch_path
from gridmeld.sinks import parquet as sink
from gridmeld.sinks.versions import VersionedStore
from gridmeld.sources.tables import GridTables

KEYS = ("zone_id", "year", "month", "hour")


def page_reports(rows: DataFrame, cells: DataFrame, deflators: DataFrame) -> dict[str, DataFrame]:
    """The reports on the dashboard's pages, by name.

    Means and totals come from the summary ``cells``; percentiles and scenarios need the mart's hours
    (``rows``).
    """
    annual = rollups.annual_summary(cells, of=CELLS)
    monthly = rollups.monthly_summary(cells, of=CELLS)
    ranges = rollups.annual_with_co2_range(cells, of=CELLS)
    what_if = scenarios.scenario_rows(rows, 100, 95, 2015, 2024)
    return {
        "annual_summary": annual,
        "monthly_summary": monthly,
        "monthly_price_band": rollups.monthly_price_band(monthly),
        "co2_error_bars": rollups.co2_error_bars(ranges),
        "headline_totals": rollups.headline_totals(ranges, deflators),
        "cumulative_savings": rollups.cumulative_savings(rollups.annual_real_cost(annual, deflators)),
        "nuclear_share": rollups.nuclear_share(cells, of=CELLS),
        "month_hour_heatmap": profiles.month_hour_heatmap(cells, of=CELLS),
        "hourly_mix": profiles.hourly_mix(cells, of=CELLS),
        "monthly_mix": profiles.monthly_mix(cells, of=CELLS),
        "hourly_price_distribution": profiles.hourly_price_distribution(rows),
        "scenario_kpis": scenarios.scenario_kpis(what_if),
        "scenario_annual": scenarios.scenario_annual(what_if),
        "mix_timeline": profiles.mix_timeline(cells, of=CELLS),
        "capacity_factor": profiles.capacity_factor(cells, of=CELLS),
        "seasonal_nuclear_band": profiles.seasonal_nuclear_band(rows),
    }


def refresh_cells(store: VersionedStore, rows: DataFrame, years: tuple[int, ...] | None = None) -> DataFrame:
    """Publish the summary cells of the mart's ``rows`` and read all cells back.

    With ``years``, cells of these years alone are computed, and those of other years stay.
    """
    done = store.latest()
    if done is None or years is None:
        store.publish(0 if done is None else done + 1, fresh={"cells": summary_cells(rows)})
    else:
        store.publish(done + 1, replaced={"cells": summary_cells(rows.where(F.col("year").isin(*years)))})
    return store.tables().cells


def figures(name: str, report: DataFrame) -> DataFrame:
    """``report`` in long form: one row per row and value column, also where the value is NULL."""
    keys = [F.col(c) if c in report.columns else F.lit(None) for c in KEYS]
    values = [c for c in report.columns if c not in (*KEYS, "period")]
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in values])
    types = ("long", "int", "int", "int")
    return report.select(
        F.lit(name).alias("report"), *[k.cast(t).alias(c) for k, t, c in zip(keys, types, KEYS)], F.inline(pairs)
    )


def publish_dashboard(
    spark: SparkSession, root: str, dashboard_root: str | None = None, years: tuple[int, ...] | None = None
) -> DataFrame:
    """Export the mart of the stored tables under ``root``, then publish the figures of all pages.

    Everything goes under ``dashboard_root`` (by default a new folder under the shared checkpoint
    root) as new versions; readers take the newest. Every report reads the export, or the summary
    cells made from it, never the stored tables. ``years`` names the years that changed since the last
    run, if others needn't be summed again.
    """
    target = dashboard_root or scratch_path(spark, "dashboard")
    pipeline.export_mart_parquet(spark, root, f"{target}/mart")
    rows = pipeline.read_mart_export(spark, f"{target}/mart")
    cells = refresh_cells(VersionedStore(spark, f"{target}/cells"), rows, years)
    reports = page_reports(rows, cells, GridTables(spark, root).deflators)
    every = reduce(DataFrame.unionByName, [figures(name, report) for name, report in reports.items()])
    sink.publish_version(every, f"{target}/figures", ("report",), ("zone_id",))
    return sink.read_published(spark, f"{target}/figures").select("report", *KEYS, "metric", "value")
