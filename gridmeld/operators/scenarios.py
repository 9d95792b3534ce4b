"""What-if scenarios: a fraction of nuclear output removed, gas priced at a chosen cost.

A scenario scales the mart's gap and fills linearly (the dispatch is not redone), so every
scenario figure is linear in the reduction ``r`` and the gas cost ``c``. The sweep exploits
that: it sums a few quantities per zone and year once, and evaluates each scenario from those
sums, so the work never multiplies hours by scenarios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.operators.marts import restrict_years
from gridmeld.params import DEFAULT_MODEL, ModelParams

KEYS = ("zone_id",)
KPI_COLUMNS = (
    "avg_scenario_price", "avg_actual_price", "price_premium", "annual_cost_billions",
    "annual_co2_mt", "avg_gas_fill_mw", "years",
)


def scenario_rows(
    rows: DataFrame,
    reduction_pct: float = 100,
    gas_cost: float = 95,
    year_from: int = 2015,
    year_to: int = 2024,
    params: ModelParams = DEFAULT_MODEL,
    keys=KEYS,
) -> DataFrame:
    """Per hour: scaled gap and fills, then price, cost and CO2 at ``gas_cost``. Not rounded."""
    r = F.lit(reduction_pct / 100.0)
    p = F.col("actual_price").cast("double")
    d = F.col("ontario_demand_mw")
    d_nz = F.nullif(d, F.lit(0)).cast("double")
    adj_gas = r * F.col("gas_fill_mw")
    delta = adj_gas / d_nz * (F.lit(float(gas_cost)) - p)
    co2 = r * (
        F.lit(params.gas_co2_kg_per_mwh) * F.col("gas_fill_mw")
        - F.lit(params.nuclear_co2_kg_per_mwh) * F.col("nuclear_mw")
    ) / F.lit(1e9)
    return restrict_years(rows, year_from, year_to).select(
        *keys, "datetime", "year",
        (r * F.col("nuclear_gap_mw")).alias("adj_nuclear_gap"),
        (r * F.col("hydro_fill_mw")).alias("adj_hydro_fill"),
        adj_gas.alias("adj_gas_fill"),
        (r * F.col("import_fill_mw")).alias("adj_import_fill"),
        delta.alias("adj_price_delta"),
        (p + delta).alias("adj_price"),
        (delta * d).alias("adj_cost_delta"),
        co2.alias("adj_co2_mt"),
        F.col("actual_price"),
        F.col("ontario_demand_mw"),
    )


def scenario_kpis(scen_rows: DataFrame, keys=KEYS) -> DataFrame:
    """Headline figures of one scenario per zone; per-year figures divide by distinct years."""
    per_year = scen_rows.groupBy(*keys, "year").agg(
        F.sum("adj_price").alias("s_price"), F.count("adj_price").alias("n_price"),
        F.sum("actual_price").alias("s_actual"), F.count("actual_price").alias("n_actual"),
        F.sum("adj_cost_delta").alias("s_cost"), F.sum("adj_co2_mt").alias("s_co2"),
        F.sum("adj_gas_fill").alias("s_gas"), F.count("adj_gas_fill").alias("n_gas"),
    )
    z = per_year.groupBy(*keys).agg(
        (F.sum("s_price") / F.nullif(F.sum("n_price"), F.lit(0))).alias("avg_scenario_price"),
        (F.sum("s_actual").cast("double") / F.nullif(F.sum("n_actual"), F.lit(0))).alias("avg_actual_price"),
        F.coalesce(F.sum("s_cost"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum("s_co2"), F.lit(0.0)).alias("co2"),
        (F.sum("s_gas") / F.nullif(F.sum("n_gas"), F.lit(0))).alias("avg_gas_fill_mw"),
        F.count(F.lit(1)).alias("years"),
    )
    return z.select(*keys, *_kpi_tail())


def _kpi_tail() -> list[F.Column]:
    years = F.col("years")
    return [
        "avg_scenario_price", "avg_actual_price",
        (F.col("avg_scenario_price") - F.col("avg_actual_price")).alias("price_premium"),
        (F.col("cost") / years / F.lit(1e9)).alias("annual_cost_billions"),
        (F.col("co2") / years).alias("annual_co2_mt"),
        "avg_gas_fill_mw", years.alias("years"),
    ]


def scenario_annual(scen_rows: DataFrame, gas_cost_low: float = 70, gas_cost_high: float = 120, keys=KEYS) -> DataFrame:
    """Per zone and year of one scenario: mean actual and scenario prices, band prices, fills."""
    p = F.col("actual_price").cast("double")
    d_nz = F.nullif(F.col("ontario_demand_mw"), F.lit(0)).cast("double")

    def at(c: float) -> F.Column:
        return p + F.col("adj_gas_fill") / d_nz * (F.lit(float(c)) - p)

    return scen_rows.groupBy(*keys, "year").agg(
        F.avg("actual_price").cast("double").alias("actual_price"),
        F.avg("adj_price").alias("scenario_price"),
        F.avg(at(gas_cost_low)).alias("price_at_70"),
        F.avg(at(gas_cost_high)).alias("price_at_120"),
        F.avg("adj_hydro_fill").alias("hydro_fill"),
        F.avg("adj_gas_fill").alias("gas_fill"),
        F.avg("adj_import_fill").alias("import_fill"),
    )


def zone_year_terms(rows: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS) -> DataFrame:
    """Per zone and year, the sums every scenario is a linear combination of.

    With ``g`` gas fill, ``n`` nuclear, ``p`` price and ``d`` demand, over hours where the
    scenario price exists (``p``, ``d`` present, ``d != 0``): count, sum p, sum g/d, sum g p/d,
    sum g, sum g p. Over priced hours: count and sum p. Over all hours: count and sum of g;
    over hours with nuclear: the CO2 term ``sum(490 g - 12 n)``.
    """
    g = F.col("gas_fill_mw").cast("double")
    p = F.col("actual_price").cast("double")
    d = F.col("ontario_demand_mw")
    ok = F.col("actual_price").isNotNull() & d.isNotNull() & (d != 0)
    d_ok = F.when(ok, d).cast("double")
    co2 = (
        F.lit(params.gas_co2_kg_per_mwh) * F.col("gas_fill_mw").cast("long")
        - F.lit(params.nuclear_co2_kg_per_mwh) * F.col("nuclear_mw").cast("long")
    )
    return rows.groupBy(*keys, "year").agg(
        F.count(d_ok).alias("a_n"),
        F.sum(F.when(ok, p)).alias("a_p"),
        F.sum(g / d_ok).alias("a_gd"),
        F.sum(g * p / d_ok).alias("a_gpd"),
        F.sum(F.when(ok, g)).alias("a_g"),
        F.sum(F.when(ok, g * p)).alias("a_gp"),
        F.count("actual_price").alias("p_n"),
        F.sum("actual_price").alias("p_sum"),
        F.count("gas_fill_mw").alias("g_n"),
        F.sum(g).alias("g_sum"),
        F.sum(co2).alias("co2_kg"),
    )


def scenario_sweep(
    rows: DataFrame, scenarios: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS
) -> DataFrame:
    """``scenario_kpis`` for every scenario and zone at once.

    Zone-year sums are matched to the distinct year ranges of the scenarios (few rows per
    zone), summed per range, and only then joined to the scenarios sharing that range.
    """
    terms = zone_year_terms(rows, params, keys)
    valid = scenarios.where(F.col("year_from") <= F.col("year_to"))
    ranges = valid.select("year_from", "year_to").distinct()
    range_years = ranges.select(
        "year_from", "year_to", F.explode(F.sequence("year_from", "year_to")).alias("year")
    )
    per_range = (
        terms.join(range_years, "year")
        .groupBy(*keys, "year_from", "year_to")
        .agg(*[F.sum(c).alias(c) for c in (
            "a_n", "a_p", "a_gd", "a_gpd", "a_g", "a_gp", "p_n", "p_sum", "g_n", "g_sum", "co2_kg"
        )], F.count(F.lit(1)).alias("years"))
    )
    joined = per_range.join(
        valid.select("scenario_id", "reduction_pct", "gas_cost", "year_from", "year_to"),
        ["year_from", "year_to"],
    )
    r = F.col("reduction_pct") / F.lit(100.0)
    c = F.col("gas_cost").cast("double")
    scen_price_sum = F.col("a_p") + r * c * F.col("a_gd") - r * F.col("a_gpd")
    cost = r * c * F.col("a_g") - r * F.col("a_gp")
    out = joined.select(
        "scenario_id", *keys,
        (scen_price_sum / F.nullif(F.col("a_n"), F.lit(0))).alias("avg_scenario_price"),
        (F.col("p_sum").cast("double") / F.nullif(F.col("p_n"), F.lit(0))).alias("avg_actual_price"),
        F.coalesce(F.when(F.col("a_n") > 0, cost), F.lit(0.0)).alias("cost"),
        F.coalesce(r * F.col("co2_kg") / F.lit(1e9), F.lit(0.0)).alias("co2"),
        (r * F.col("g_sum") / F.nullif(F.col("g_n"), F.lit(0))).alias("avg_gas_fill_mw"),
        "years",
    )
    return out.select("scenario_id", *keys, *_kpi_tail())
