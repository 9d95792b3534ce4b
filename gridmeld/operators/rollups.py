"""Monthly and annual rollups of the counterfactual mart, CO2 ranges and savings totals.

All are ordinary group-bys, so Spark runs them as a partial aggregate before the shuffle and a
final one after it: only one row per group and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeld.operators.measures import HOURS, OverHours
from gridmeld.params import DEFAULT_MODEL, ModelParams

KEYS = ("zone_id",)


def summary_measures(of: OverHours = HOURS) -> list[F.Column]:
    """Means skip NULLs (NULL if none); CO2 and cost sums are 0 when every value is NULL."""
    return [
        of.mean("actual_price").alias("avg_actual_price"),
        of.mean("gas_fill_mw").alias("avg_gas_fill_mw"),
        of.mean("ontario_demand_mw").alias("avg_demand_mw"),
        of.mean("nuclear_mw").alias("avg_nuclear_mw"),
        *[
            F.coalesce(of.total(c), F.lit(0)).cast("decimal(28,2)").alias(name)
            for c, name in (("co2_avoided_tonnes", "co2_tonnes"), ("cost_delta_dollars", "cost_delta"))
        ],
    ]


def monthly_summary(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    return (
        rows.groupBy(*keys, "year", "month")
        .agg(*summary_measures(of))
        .select(
            *keys, "year", "month",
            F.make_date("year", "month", F.lit(1)).alias("period"),
            "avg_actual_price", "avg_gas_fill_mw", "avg_demand_mw", "avg_nuclear_mw",
            "co2_tonnes", "cost_delta",
        )
    )


def annual_summary(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    return rows.groupBy(*keys, "year").agg(*summary_measures(of))


def monthly_price_band(monthly: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS) -> DataFrame:
    """Counterfactual price from the month's mean price and mean gas share of demand."""
    p = F.col("avg_actual_price")
    share = F.col("avg_gas_fill_mw") / F.nullif(F.col("avg_demand_mw"), F.lit(0.0))

    def band(c: int) -> F.Column:
        return p + share * (F.lit(float(c)) - p)

    return monthly.select(
        *keys, "year", "month",
        band(params.gas_cost).alias("cf_price_base"),
        band(params.gas_cost_low).alias("cf_price_low"),
        band(params.gas_cost_high).alias("cf_price_high"),
    )


def co2_range_measures(params: ModelParams = DEFAULT_MODEL, of: OverHours = HOURS) -> list[F.Column]:
    """CO2 under the low and high gas emission factors.

    ``*_per_hour`` apply the factors to mean MW (tonnes per hour, the figure the model's range has
    always been quoted in); ``co2_low`` and ``co2_high`` apply them to summed MWh, the period
    totals, which the error bars and headline totals use.
    """
    g_mean, n_mean = of.mean("gas_fill_mw"), of.mean("nuclear_mw")
    g_sum = F.coalesce(of.total("gas_fill_mw"), F.lit(0)).cast("double")
    n_sum = F.coalesce(of.total("nuclear_mw"), F.lit(0)).cast("double")
    nf = F.lit(params.nuclear_co2_t_per_mwh)
    lo, hi = F.lit(params.gas_co2_t_per_mwh_low), F.lit(params.gas_co2_t_per_mwh_high)
    return [
        (g_mean * lo - n_mean * nf).alias("co2_low_per_hour"),
        (g_mean * hi - n_mean * nf).alias("co2_high_per_hour"),
        (g_sum * lo - n_sum * nf).alias("co2_low"),
        (g_sum * hi - n_sum * nf).alias("co2_high"),
    ]


def co2_sensitivity_monthly(rows: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS) -> DataFrame:
    return rows.groupBy(*keys, "year", "month").agg(*co2_range_measures(params))


def co2_sensitivity_annual(rows: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS) -> DataFrame:
    return rows.groupBy(*keys, "year").agg(*co2_range_measures(params))


def annual_with_co2_range(
    rows: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS, of: OverHours = HOURS
) -> DataFrame:
    """One pass over the mart giving the annual summary and the annual CO2 range together."""
    return rows.groupBy(*keys, "year").agg(*summary_measures(of), *co2_range_measures(params, of))


def co2_error_bars(annual_range: DataFrame, keys=KEYS) -> DataFrame:
    """CO2 per year in megatonnes with the distance up to the high and down to the low estimate."""
    base = F.col("co2_tonnes").cast("double")
    return annual_range.select(
        *keys, "year",
        (base / 1e6).alias("base_mt"),
        ((F.col("co2_high") - base) / 1e6).alias("plus_mt"),
        ((base - F.col("co2_low")) / 1e6).alias("minus_mt"),
    )


def annual_real_cost(annual: DataFrame, deflators: DataFrame, keys=KEYS) -> DataFrame:
    """Cost change per year in nominal and 2024 dollars; unlisted years have no real figure."""
    cpi = deflators.select("year", "cpi").dropDuplicates(["year"])
    return annual.join(cpi, "year", "left").select(
        *keys, "year", "cost_delta", "cpi", (F.col("cost_delta") * F.col("cpi")).alias("cost_real"),
    )


def cumulative_savings(real_cost: DataFrame, keys=KEYS) -> DataFrame:
    """Running nominal and real savings by year, in billions.

    The window holds one zone's years only (a dozen rows), so it never grows with the data. The
    real running total is NULL in a year without a deflator and resumes after it.
    """
    w = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return real_cost.select(
        *keys, "year",
        (F.col("cost_delta").cast("double") / 1e9).alias("annual_b"),
        (F.sum("cost_delta").over(w).cast("double") / 1e9).alias("cumulative_nominal_b"),
        F.when(
            F.col("cost_real").isNotNull(), F.sum("cost_real").over(w).cast("double") / 1e9
        ).alias("cumulative_real_b"),
    )


def headline_totals(annual_range: DataFrame, deflators: DataFrame, keys=KEYS) -> DataFrame:
    """Per zone: CO2 avoided (base, low, high) in Mt and savings in $B, nominal and real."""
    cpi = deflators.select("year", "cpi").dropDuplicates(["year"])
    real = F.col("cost_delta") * F.col("cpi")
    return (
        annual_range.join(cpi, "year", "left")
        .groupBy(*keys)
        .agg(
            (F.sum("co2_tonnes").cast("double") / 1e6).alias("co2_base_mt"),
            (F.sum("co2_low") / 1e6).alias("co2_low_mt"),
            (F.sum("co2_high") / 1e6).alias("co2_high_mt"),
            (F.sum("cost_delta").cast("double") / 1e9).alias("savings_nominal_b"),
            (F.coalesce(F.sum(real), F.lit(0)).cast("double") / 1e9).alias("savings_real_b"),
        )
    )


def nuclear_share(rows: DataFrame, keys=KEYS, of: OverHours = HOURS) -> DataFrame:
    """Mean of hourly nuclear share of total generation, in percent (a mean of ratios)."""
    return rows.groupBy(*keys).agg(of.mean("nuclear_share_pct").alias("nuclear_share_pct"))
