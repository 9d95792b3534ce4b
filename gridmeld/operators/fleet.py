"""Nuclear unit refurbishment windows laid over the mart.

Windows are whole years ``[start_year, min(end_year, clip_year))`` and may overlap, so a month
can belong to two windows: never total across these outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KEYS = ("zone_id",)


def _window_end(clip_year: int) -> F.Column:
    return F.least(F.col("end_year"), F.lit(clip_year))


def refurbishment_overlay(timeline: DataFrame, outages: DataFrame, clip_year: int = 2025) -> DataFrame:
    """Each outage window joined to the zone's mix-timeline months it covers.

    The timeline has at most 12 rows per zone and year, so the zone-keyed range join stays small
    per key even for the main grid.
    """
    w = outages.select(
        "outage_id", "zone_id", "unit", "start_year", _window_end(clip_year).alias("window_end")
    )
    covered = (F.col("year") >= F.col("start_year")) & (F.col("year") < F.col("window_end"))
    return (
        timeline.join(w, "zone_id")
        .where(covered)
        .select(
            "outage_id", "zone_id", "unit", "year", "month", "period", "avg_nuclear_mw",
            (F.col("window_end") - F.col("start_year")).alias("window_years"),
        )
    )


def zone_year_sums(rows: DataFrame) -> DataFrame:
    """Counts and sums of nuclear, gas and price per zone and year, for window comparisons."""
    return rows.groupBy("zone_id", "year").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("nuclear_mw").alias("n_nuclear"), F.sum("nuclear_mw").alias("s_nuclear"),
        F.count("gas_mw").alias("n_gas"), F.sum("gas_mw").alias("s_gas"),
        F.count("actual_price").alias("n_price"), F.sum("actual_price").alias("s_price"),
    )


def refurbishment_impact(rows: DataFrame, outages: DataFrame, clip_year: int = 2025) -> DataFrame:
    """Mean nuclear, gas and price inside each outage window against the zone's other hours.

    The mart is first reduced to one row per zone and year, and the windows are matched to
    those few rows, so no hourly row is shuffled by zone or copied per window.
    """
    sums = zone_year_sums(rows)
    w = outages.select(
        "outage_id", "zone_id", "unit", "start_year", _window_end(clip_year).alias("window_end")
    )
    inside = (F.col("year") >= F.col("start_year")) & (F.col("year") < F.col("window_end"))

    def part(c: str, flag: bool) -> F.Column:
        cond = inside if flag else ~inside
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))

    agg = sums.join(w, "zone_id").groupBy("outage_id", "zone_id", "unit").agg(
        *[part(c, flag).alias(f"{c}_{'in' if flag else 'out'}")
          for c in ("hours", "n_nuclear", "s_nuclear", "n_gas", "s_gas", "n_price", "s_price")
          for flag in (True, False)]
    )

    def mean(s: str, n: str) -> F.Column:
        return F.col(s).cast("double") / F.nullif(F.col(n), F.lit(0))

    return agg.select(
        "outage_id", "zone_id", "unit",
        F.col("hours_in").cast("long").alias("hours_in"),
        F.col("hours_out").cast("long").alias("hours_out"),
        mean("s_nuclear_in", "n_nuclear_in").alias("nuclear_in"),
        mean("s_nuclear_out", "n_nuclear_out").alias("nuclear_out"),
        mean("s_gas_in", "n_gas_in").alias("gas_in"),
        mean("s_gas_out", "n_gas_out").alias("gas_out"),
        mean("s_price_in", "n_price_in").alias("price_in"),
        mean("s_price_out", "n_price_out").alias("price_out"),
    )


def model_backtest(rows: DataFrame, outages: DataFrame, clip_year: int = 2025) -> DataFrame:
    """The price rise the model predicts for each outage window against the rise observed.

    Inside a window the zone lost part of its nuclear output. The model says what losing all of it
    adds to the price (``price_delta``), so it predicts that share of the rise. The baseline is the
    zone's hours outside all its windows. As in ``refurbishment_impact``, the mart is first reduced
    to one row per zone and year.
    """
    measures = ("nuclear_mw", "price_delta", "actual_price")
    sums = rows.groupBy("zone_id", "year").agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.count(c).alias(f"n_{c}") for c in measures], *[F.sum(c).alias(f"s_{c}") for c in measures],
    )
    windows = outages.select("outage_id", "zone_id", "unit", "start_year", _window_end(clip_year).alias("window_end"))
    within = (F.col("year") >= F.col("start_year")) & (F.col("year") < F.col("window_end"))
    out_years = sums.select("zone_id", "year").join(windows, "zone_id").where(within).select("zone_id", "year").distinct()
    sums = sums.join(out_years.withColumn("out", F.lit(True)), ["zone_id", "year"], "left")

    def total(c: str, where: F.Column) -> F.Column:
        return F.sum(F.when(where, F.col(c)))

    def mean(c: str, where: F.Column) -> F.Column:
        return total(f"s_{c}", where).cast("double") / F.nullif(total(f"n_{c}", where), F.lit(0))

    baseline = F.col("out").isNull()
    found = sums.join(windows, "zone_id").groupBy("outage_id", "zone_id", "unit").agg(
        F.coalesce(total("hours", within), F.lit(0)).cast("long").alias("hours_in"),
        F.coalesce(total("hours", baseline), F.lit(0)).cast("long").alias("hours_baseline"),
        (100 * (1 - mean("nuclear_mw", within) / F.nullif(mean("nuclear_mw", baseline), F.lit(0.0)))).alias("lost_pct"),
        mean("price_delta", baseline).alias("full_rise"),
        (mean("actual_price", within) - mean("actual_price", baseline)).alias("observed_rise"),
    )
    found = found.withColumn("predicted_rise", F.col("lost_pct") / 100 * F.col("full_rise"))
    error = 100 * (F.col("predicted_rise") - F.col("observed_rise")) / F.nullif(F.abs("observed_rise"), F.lit(0.0))
    return found.select(
        "outage_id", "zone_id", "unit", "hours_in", "hours_baseline", "lost_pct", "predicted_rise", "observed_rise",
        error.alias("error_pct"),
    )
