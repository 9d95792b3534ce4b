"""Jobs over the stored tables: staging views, the hourly fact, the counterfactual mart and
the reports built on the mart. Each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeld.operators import (
    costs, dispatch, emissions, findings, fleet, marts, profiles, redispatch, rollups, scenarios, staging,
)
from gridmeld.params import DEFAULT_MODEL, ModelParams
from gridmeld.sources.tables import GridTables


def _analysis(spark: SparkSession, root: str, year_from=None, year_to=None, params=DEFAULT_MODEL) -> DataFrame:
    t = GridTables(spark, root)
    return marts.analysis_rows(
        t.stored_generation, t.stored_demand, t.stored_price, t.hydro_caps, year_from, year_to, params
    )


def _output(spark: SparkSession, root: str) -> DataFrame:
    """Generation hours of the analysis years, for reports on output alone."""
    return marts.generation_rows(GridTables(spark, root).stored_generation)


def _dispatch(spark: SparkSession, root: str, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Gas fill and nuclear output of the analysis years, for reports that need no demand or price."""
    t = GridTables(spark, root)
    hours = marts.restrict_years(t.stored_generation, params.year_from, params.year_to)
    return marts.with_calendar(marts.co2_avoided_hourly(hours, t.hydro_caps, params))


def _output_and_price(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return marts.generation_rows(t.stored_generation, t.stored_price)


def stg_generation(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_generation(GridTables(spark, root).stored_generation)


def stg_demand(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_demand(GridTables(spark, root).stored_demand)


def stg_price(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_price(GridTables(spark, root).stored_price)


def fact_grid_demand(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return marts.fact_grid_demand(t.stored_generation, t.stored_demand, t.stored_price)


def fact_counterfactual(spark: SparkSession, root: str, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    t = GridTables(spark, root)
    return marts.fact_counterfactual(
        t.stored_generation, t.stored_demand, t.stored_price, t.hydro_caps, params
    )


def hourly_hydro_headroom(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return marts.hourly_hydro_headroom(t.stored_generation, t.hydro_caps)


def merit_order_fills(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return marts.merit_order_fills(t.stored_generation, t.hydro_caps)


def biofuel_before_gas(spark: SparkSession, root: str, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    t = GridTables(spark, root)
    hours = marts.restrict_years(t.stored_generation, params.year_from, params.year_to)
    return dispatch.biofuel_before_gas(hours, t.hydro_caps, params)


def counterfactual_prices(spark: SparkSession, root: str) -> DataFrame:
    return marts.counterfactual_prices(fact_counterfactual(spark, root))


def co2_avoided_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return marts.co2_avoided_hourly(t.stored_generation, t.hydro_caps)


def mart_analysis_rows(spark: SparkSession, root: str, year_from: int = 2015, year_to: int = 2024) -> DataFrame:
    return _analysis(spark, root, year_from, year_to)


def counterfactual_with_derived_caps(spark: SparkSession, root: str) -> DataFrame:
    """The mart with each zone's hydro ceilings derived from its own stored history."""
    t = GridTables(spark, root)
    caps = findings.derive_hydro_caps(t.stored_generation)
    fact = marts.fact_grid_demand(t.stored_generation, t.stored_demand, t.stored_price)
    return marts.counterfactual_from_fact(fact, caps)


def fuel_co2_factors(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return emissions.co2_from_factors(t.stored_generation, t.hydro_caps, t.fuel_co2_factors)


def grid_carbon_footprint(spark: SparkSession, root: str, year_from: int = 2015, year_to: int = 2024) -> DataFrame:
    t = GridTables(spark, root)
    return emissions.carbon_footprint(t.stored_generation, t.hydro_caps, t.fuel_co2_factors, year_from, year_to)


def import_shortfall_runs(spark: SparkSession, root: str) -> DataFrame:
    return emissions.import_runs(merit_order_fills(spark, root))


def annual_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.annual_summary(_analysis(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.monthly_summary(_analysis(spark, root))


def monthly_price_band(spark: SparkSession, root: str) -> DataFrame:
    return rollups.monthly_price_band(monthly_summary(spark, root))


def co2_sensitivity_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rollups.co2_sensitivity_monthly(_dispatch(spark, root))


def co2_sensitivity_annual(spark: SparkSession, root: str) -> DataFrame:
    return rollups.co2_sensitivity_annual(_dispatch(spark, root))


def co2_error_bars(spark: SparkSession, root: str) -> DataFrame:
    return rollups.co2_error_bars(rollups.annual_with_co2_range(_analysis(spark, root)))


def headline_totals(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return rollups.headline_totals(rollups.annual_with_co2_range(_analysis(spark, root)), t.deflators)


def annual_real_cost(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return rollups.annual_real_cost(annual_summary(spark, root), t.deflators)


def cumulative_savings(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cumulative_savings(annual_real_cost(spark, root))


def nuclear_share(spark: SparkSession, root: str) -> DataFrame:
    return rollups.nuclear_share(_output(spark, root))


def month_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return profiles.month_hour_heatmap(_output_and_price(spark, root))


def share_price_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiles.share_price_correlations(month_hour_heatmap(spark, root))


def hourly_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_correlations(_output_and_price(spark, root))


def hourly_mix(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_mix(_output(spark, root))


def monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    return profiles.monthly_mix(_output(spark, root))


def mix_timeline(spark: SparkSession, root: str) -> DataFrame:
    return profiles.mix_timeline(_output(spark, root))


def hourly_price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_price_distribution(_output_and_price(spark, root))


def hourly_price_distribution_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_price_distribution_approx(_output_and_price(spark, root))


def capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    return profiles.capacity_factor(_output(spark, root))


def seasonal_nuclear_band(spark: SparkSession, root: str) -> DataFrame:
    return profiles.seasonal_nuclear_band(_output(spark, root))


def heatmap_pivot(spark: SparkSession, root: str, metric: str = "avg_price") -> DataFrame:
    return profiles.heatmap_pivot(month_hour_heatmap(spark, root), metric)


def heatmap_extremes(spark: SparkSession, root: str) -> DataFrame:
    return profiles.heatmap_extremes(month_hour_heatmap(spark, root))


def refurbishment_overlay(spark: SparkSession, root: str, clip_year: int = 2025) -> DataFrame:
    t = GridTables(spark, root)
    return fleet.refurbishment_overlay(mix_timeline(spark, root), t.unit_outages, clip_year)


def refurbishment_impact(spark: SparkSession, root: str, clip_year: int = 2025) -> DataFrame:
    t = GridTables(spark, root)
    return fleet.refurbishment_impact(_output_and_price(spark, root), t.unit_outages, clip_year)


def derive_hydro_caps(spark: SparkSession, root: str) -> DataFrame:
    return findings.derive_hydro_caps(GridTables(spark, root).stored_generation)


def derive_hydro_caps_approx(spark: SparkSession, root: str) -> DataFrame:
    return findings.derive_hydro_caps(GridTables(spark, root).stored_generation, observed=True)


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    return findings.key_findings(_analysis(spark, root))


def price_extremes(spark: SparkSession, root: str) -> DataFrame:
    return findings.price_extremes(_output_and_price(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    t = GridTables(spark, root)
    return findings.coverage_summary(marts.priced_hours(t.stored_generation, t.stored_price))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return findings.coverage_gaps(fact_grid_demand(spark, root))


def zone_savings_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return findings.zone_savings_ranking(annual_summary(spark, root), k)


def mart_invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    return findings.mart_invariant_violations(fact_counterfactual(spark, root))


def scenario_rows(
    spark: SparkSession, root: str, reduction_pct: float = 100, gas_cost: float = 95,
    year_from: int = 2015, year_to: int = 2024,
) -> DataFrame:
    rows = _analysis(spark, root, year_from, year_to)
    out = scenarios.scenario_rows(rows, reduction_pct, gas_cost, year_from, year_to)
    return out.drop("actual_price", "ontario_demand_mw")


def scenario_kpis(
    spark: SparkSession, root: str, reduction_pct: float = 100, gas_cost: float = 95,
    year_from: int = 2015, year_to: int = 2024,
) -> DataFrame:
    rows = _analysis(spark, root, year_from, year_to)
    return scenarios.scenario_kpis(scenarios.scenario_rows(rows, reduction_pct, gas_cost, year_from, year_to))


def scenario_annual(
    spark: SparkSession, root: str, reduction_pct: float = 100, gas_cost: float = 95,
    year_from: int = 2015, year_to: int = 2024,
) -> DataFrame:
    rows = _analysis(spark, root, year_from, year_to)
    return scenarios.scenario_annual(scenarios.scenario_rows(rows, reduction_pct, gas_cost, year_from, year_to))


def _scenario_years(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """Mart rows of all years that the scenarios cover."""
    bounds = table.where("year_from <= year_to").agg({"year_from": "min", "year_to": "max"}).first()
    return _analysis(spark, root) if bounds[0] is None else _analysis(spark, root, int(bounds[0]), int(bounds[1]))


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Every scenario of the scenarios table; the mart is read once over all their years."""
    table = GridTables(spark, root).scenarios
    return scenarios.scenario_sweep(_scenario_years(spark, root, table), table)


def redispatch_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Every scenario with the merit order redone for its reduced nuclear fleet."""
    table = GridTables(spark, root).scenarios
    return redispatch.redispatch_scenarios(_scenario_years(spark, root, table), table)


def calibrate_gas_cost(spark: SparkSession, root: str) -> DataFrame:
    return costs.calibrate_gas_cost(_analysis(spark, root))


def surplus_baseload(spark: SparkSession, root: str) -> DataFrame:
    return costs.surplus_baseload(_analysis(spark, root))
