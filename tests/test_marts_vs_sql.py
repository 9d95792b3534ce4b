"""Mart and report jobs against their DuckDB statements, on clean, larger and odd tables."""

from __future__ import annotations

import pytest

from gridmeld.plans import marts as plans
from gridmeld.plans import marts_sql as sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "stg_generation": sql.STG_GENERATION_SQL,
    "stg_demand": sql.STG_DEMAND_SQL,
    "stg_price": sql.STG_PRICE_SQL,
    "fact_grid_demand": sql.FACT_GRID_DEMAND_SQL,
    "fact_counterfactual": sql.FACT_COUNTERFACTUAL_SQL,
    "hourly_hydro_headroom": sql.HOURLY_HYDRO_HEADROOM_SQL,
    "merit_order_fills": sql.MERIT_ORDER_FILLS_SQL,
    "counterfactual_prices": sql.COUNTERFACTUAL_PRICES_SQL,
    "co2_avoided_hourly": sql.CO2_AVOIDED_HOURLY_SQL,
    "mart_analysis_rows": sql.MART_ANALYSIS_ROWS_SQL,
    "counterfactual_with_derived_caps": sql.COUNTERFACTUAL_WITH_DERIVED_CAPS_SQL,
    "annual_summary": sql.ANNUAL_SUMMARY_SQL,
    "monthly_summary": sql.MONTHLY_SUMMARY_SQL,
    "monthly_price_band": sql.MONTHLY_PRICE_BAND_SQL,
    "co2_sensitivity_monthly": sql.CO2_SENSITIVITY_MONTHLY_SQL,
    "co2_sensitivity_annual": sql.CO2_SENSITIVITY_ANNUAL_SQL,
    "co2_error_bars": sql.CO2_ERROR_BARS_SQL,
    "headline_totals": sql.HEADLINE_TOTALS_SQL,
    "annual_real_cost": sql.ANNUAL_REAL_COST_SQL,
    "cumulative_savings": sql.CUMULATIVE_SAVINGS_SQL,
    "nuclear_share": sql.NUCLEAR_SHARE_SQL,
    "month_hour_heatmap": sql.MONTH_HOUR_HEATMAP_SQL,
    "share_price_correlations": sql.SHARE_PRICE_CORRELATIONS_SQL,
    "hourly_correlations": sql.HOURLY_CORRELATIONS_SQL,
    "hourly_mix": sql.HOURLY_MIX_SQL,
    "monthly_mix": sql.MONTHLY_MIX_SQL,
    "mix_timeline": sql.MIX_TIMELINE_SQL,
    "hourly_price_distribution": sql.HOURLY_PRICE_DISTRIBUTION_SQL,
    "capacity_factor": sql.CAPACITY_FACTOR_SQL,
    "seasonal_nuclear_band": sql.SEASONAL_NUCLEAR_BAND_SQL,
    "heatmap_pivot": sql.HEATMAP_PIVOT_SQL,
    "heatmap_extremes": sql.HEATMAP_EXTREMES_SQL,
    "refurbishment_overlay": sql.REFURBISHMENT_OVERLAY_SQL,
    "refurbishment_impact": sql.REFURBISHMENT_IMPACT_SQL,
    "derive_hydro_caps": sql.DERIVE_HYDRO_CAPS_SQL,
    "key_findings": sql.KEY_FINDINGS_SQL,
    "price_extremes": sql.PRICE_EXTREMES_SQL,
    "coverage_summary": sql.COVERAGE_SUMMARY_SQL,
    "coverage_gaps": sql.COVERAGE_GAPS_SQL,
    "zone_savings_ranking": sql.ZONE_SAVINGS_RANKING_SQL,
    "mart_invariant_violations": sql.MART_INVARIANT_VIOLATIONS_SQL,
    "scenario_rows": sql.SCENARIO_ROWS_SQL,
    "scenario_kpis": sql.SCENARIO_KPIS_SQL,
    "scenario_annual": sql.SCENARIO_ANNUAL_SQL,
    "scenario_sweep": sql.SCENARIO_SWEEP_SQL,
}

FOLDERS = ("sf0.01", "odd", "sf0.1")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(plans, name)(spark, root)
    con = duck_for(root)
    assert_same_rows(df, duck_rows(con, CASES[name], df.columns), rel=1e-7, abs_=1e-7)
