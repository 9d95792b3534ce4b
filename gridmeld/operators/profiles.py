"""Generation-mix and price profiles: heatmaps, correlations, percentiles, capacity factors.

Percentile groups are (zone, hour) or (zone, month): each holds at most the hours of the
analysed years (a few thousand values) whatever the number of zones, so exact percentiles keep
bounded per-group state. The ``*_approx`` variants rank
distinct values, for long histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeld.functions.columns import pair_count, pearson, ratio_pct
from gridmeld.operators.measures import HOURS, OverHours
from gridmeld.params import DEFAULT_MODEL, FUEL_COLUMNS, ModelParams

KEYS = ("zone_id",)
HEATMAP_METRICS = ("nuclear_share_pct", "gas_share_pct", "avg_price")
SHARE_PAIRS = (
    ("gas_price", "gas_share_pct", "avg_price"),
    ("nuclear_price", "nuclear_share_pct", "avg_price"),
    ("nuclear_gas", "nuclear_share_pct", "gas_share_pct"),
)
PRICE_QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
QUANTILE_NAMES = ("p10", "p25", "p50", "p75", "p90")


def month_hour_heatmap(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    """Per month-of-year x hour-of-day cell: mean nuclear share, gas share and price."""
    return rows.groupBy(*keys, "month", "hour").agg(
        of.mean("nuclear_share_pct").alias("nuclear_share_pct"),
        of.mean("gas_share_pct").alias("gas_share_pct"),
        of.mean("actual_price").alias("avg_price"),
    )


def _pairs_to_rows(stats: DataFrame, keys, fields: tuple[str, ...]) -> DataFrame:
    """Turn per-pair struct columns into one row per pair."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("pair"), *[F.col(f"{name}.{f}").alias(f) for f in fields])
        for name, _, _ in SHARE_PAIRS
    ])
    return stats.select(*keys, F.inline(pairs))


def share_price_correlations(heatmap: DataFrame, keys=KEYS) -> DataFrame:
    """Pearson r across a zone's month-hour cells for three share/price pairs."""
    aggs = [
        F.struct(
            pearson(F.col(x), F.col(y)).alias("r"), pair_count(F.col(x), F.col(y)).alias("cells")
        ).alias(name)
        for name, x, y in SHARE_PAIRS
    ]
    return _pairs_to_rows(heatmap.groupBy(*keys).agg(*aggs), keys, ("r", "cells"))


def hourly_correlations(rows: DataFrame, keys=KEYS) -> DataFrame:
    """The same three correlations over hours, with sample size and t statistic."""
    shares = rows.select(
        *keys,
        ratio_pct("gas_mw", "total_mw").alias("gas_share_pct"),
        ratio_pct("nuclear_mw", "total_mw").alias("nuclear_share_pct"),
        F.col("actual_price").cast("double").alias("avg_price"),
    )
    aggs = [
        F.struct(
            pair_count(F.col(x), F.col(y)).alias("n"), pearson(F.col(x), F.col(y)).alias("r")
        ).alias(name)
        for name, x, y in SHARE_PAIRS
    ]
    out = _pairs_to_rows(shares.groupBy(*keys).agg(*aggs), keys, ("n", "r"))
    r, n = F.col("r"), F.col("n")
    # Two points always lie on a line; rounding may leave r just beside 1.
    exact = (n == 2) | (F.abs(r) > 1 - 1e-12)
    out = out.withColumn("r", F.when(exact, F.signum(r)).otherwise(r))
    t = F.when(F.abs(r) < 1, r * F.sqrt((n - 2) / (F.lit(1.0) - r * r)))
    return out.select(*keys, "pair", "n", "r", t.alias("t"))


def _fuel_means(of: OverHours) -> list[F.Column]:
    return [of.mean(c).alias(f"avg_{c}") for c in FUEL_COLUMNS]


def hourly_mix(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    return rows.groupBy(*keys, "hour").agg(*_fuel_means(of))


def monthly_mix(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    return rows.groupBy(*keys, "month").agg(*_fuel_means(of))


def mix_timeline(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    timeline = rows.groupBy(*keys, "year", "month").agg(*_fuel_means(of))
    period = F.col("year") + (F.col("month") - 1) / F.lit(12.0)
    return timeline.select(*keys, "year", "month", period.alias("period"), *[f"avg_{c}" for c in FUEL_COLUMNS])


def _quantile_columns(values: F.Column) -> list[F.Column]:
    return [values[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)]


def hourly_price_distribution(rows: DataFrame, keys=KEYS) -> DataFrame:
    """Exact interpolated price percentiles and mean per hour of day."""
    price = F.col("actual_price").cast("double")
    dist = (
        rows.where(F.col("actual_price").isNotNull())
        .groupBy(*keys, "hour")
        .agg(
            F.percentile(price, [*PRICE_QUANTILES]).alias("q"),
            F.avg("actual_price").cast("double").alias("mean"),
        )
    )
    return dist.select(*keys, "hour", *_quantile_columns(F.col("q")), "mean")


def ranked_quantiles(values: DataFrame, keys: list[str], value: str, quantiles, names) -> DataFrame:
    """Per group, the observed value of rank nearest to ``q (n - 1)`` for each ``q``, and ``n`` and ``total``.

    Equal values are counted first, so the running count that finds a rank passes over a group's
    distinct values only, however long its history is.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies"))
    group = Window.partitionBy(*keys)
    upto = F.sum("copies").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumns({"upto": upto, "n": F.sum("copies").over(group)})
    picks = [
        F.min(F.when(F.col("upto") > F.round((F.col("n") - 1) * F.lit(q)), F.col(value))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    total = F.sum(F.col(value) * F.col("copies")).alias("total")
    return ranked.groupBy(*keys).agg(*picks, F.max("n").alias("n"), total)


def hourly_price_distribution_approx(rows: DataFrame, keys=KEYS) -> DataFrame:
    """Price percentiles that are observed prices, of the nearest rank, and the mean."""
    prices = rows.select(*keys, "hour", F.col("actual_price").cast("double").alias("price"))
    group = [*keys, "hour"]
    ranked = ranked_quantiles(prices, group, "price", PRICE_QUANTILES, QUANTILE_NAMES)
    return ranked.select(*group, *QUANTILE_NAMES, (F.col("total") / F.col("n")).alias("mean"))


def capacity_factor(
    rows: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS, of: OverHours = HOURS
) -> DataFrame:
    """Mean nuclear output per year as a share of fleet capacity, beside the benchmark."""
    annual = rows.groupBy(*keys, "year").agg(of.mean("nuclear_mw").alias("mean_nuclear"))
    m = F.col("mean_nuclear")
    return annual.select(
        *keys, "year",
        F.bround(m, 0).cast("long").alias("mean_nuclear_mw"),
        F.bround(m / F.lit(float(params.nuclear_fleet_mw)) * F.lit(100.0), 1).alias(
            "capacity_factor_pct"
        ),
        F.lit(params.capacity_benchmark_pct).alias("benchmark_pct"),
    )


def seasonal_nuclear_band(rows: DataFrame, keys=KEYS) -> DataFrame:
    """Per calendar month: mean nuclear output and its 10th and 90th percentiles."""
    n = F.col("nuclear_mw")
    band = (
        rows.where(n.isNotNull())
        .groupBy(*keys, "month")
        .agg(F.avg(n).alias("nuclear_mean"), F.percentile(n.cast("double"), [0.10, 0.90]).alias("q"))
    )
    return band.select(
        *keys, "month", "nuclear_mean",
        F.col("q")[0].alias("nuclear_min"), F.col("q")[1].alias("nuclear_max"),
    )


def heatmap_pivot(heatmap: DataFrame, metric: str = "avg_price", keys=KEYS) -> DataFrame:
    """One metric as month rows by 24 hour columns ``h0`` .. ``h23``.

    The hour list is given, so the pivot needs no job to discover its values.
    """
    if metric not in HEATMAP_METRICS:
        raise ValueError(f"metric must be one of {HEATMAP_METRICS}")
    wide = heatmap.groupBy(*keys, "month").pivot("hour", list(range(24))).agg(F.max(metric))
    return wide.select(*keys, "month", *[F.col(str(h)).alias(f"h{h}") for h in range(24)])


def heatmap_extremes(heatmap: DataFrame, keys=KEYS) -> DataFrame:
    """Highest and lowest cell of each metric; ties go to the earliest month, then hour."""
    long = heatmap.select(
        *keys, "month", "hour",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in HEATMAP_METRICS
        ])),
    ).where(F.col("value").isNotNull())
    cell = F.struct("month", "hour", "value")
    best = long.groupBy(*keys, "metric").agg(
        F.max_by(cell, F.struct(F.col("value"), -F.col("month"), -F.col("hour"))).alias("max"),
        F.min_by(cell, F.struct(F.col("value"), F.col("month"), F.col("hour"))).alias("min"),
    )
    return best.select(
        *keys, "metric",
        F.inline(F.array(
            F.struct(F.lit("max").alias("extreme"), F.col("max.month").alias("month"),
                     F.col("max.hour").alias("hour"), F.col("max.value").alias("value")),
            F.struct(F.lit("min").alias("extreme"), F.col("min.month").alias("month"),
                     F.col("min.hour").alias("hour"), F.col("min.value").alias("value")),
        )),
    )
