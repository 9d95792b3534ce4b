"""Laws of the jobs: scenario identities, sketch accuracy, ranking, declared output columns and plans."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from gridmeld.operators import emissions, profiles, scenarios
from gridmeld.operators.findings import zone_savings_ranking
from gridmeld.plans import marts as plans
from tests.conftest import data_dir

ROOT = "sf0.1"


@pytest.fixture(scope="module")
def rows(spark):
    return plans.mart_analysis_rows(spark, data_dir(ROOT)).cache()


def test_zero_reduction_changes_nothing(spark, rows):
    out = scenarios.scenario_rows(rows, reduction_pct=0).agg(
        F.max(F.abs("adj_gas_fill")), F.max(F.abs("adj_price_delta")), F.max(F.abs("adj_cost_delta"))
    ).first()
    assert all(v == 0 for v in out)


def test_full_reduction_at_base_cost_matches_mart_delta(spark, rows):
    s = scenarios.scenario_rows(rows, 100, 95).select("zone_id", "datetime", "adj_price_delta")
    joined = s.join(rows.select("zone_id", "datetime", "price_delta"), ["zone_id", "datetime"])
    worst = joined.agg(F.max(F.abs(F.col("adj_price_delta") - F.col("price_delta").cast("double")))).first()[0]
    assert worst <= 0.00005 + 1e-9


def test_sweep_equals_single_scenarios(spark, rows):
    root = data_dir(ROOT)
    sweep = {(r["scenario_id"], r["zone_id"]): r for r in plans.scenario_sweep(spark, root).collect()}
    picked = spark.read.parquet(f"{root}/scenarios.parquet").where(
        "scenario_id % 997 = 3 OR (reduction_pct = 100 AND gas_cost = 95 AND year_from = 2015 AND year_to = 2024)"
    ).collect()
    assert picked
    for sc in picked:
        single = plans.scenario_kpis(spark, root, sc["reduction_pct"], sc["gas_cost"], sc["year_from"], sc["year_to"])
        for r in single.collect():
            got = sweep[(sc["scenario_id"], r["zone_id"])]
            for c in scenarios.KPI_COLUMNS:
                a, b = got[c], r[c]
                assert (a is None) == (b is None), c
                if a is not None:
                    assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (sc, c, a, b)


def test_sweep_does_not_depend_on_scenario_subset(spark, rows):
    sc = spark.read.parquet(f"{data_dir(ROOT)}/scenarios.parquet")
    some = sc.where("gas_cost = 120")
    whole = scenarios.scenario_sweep(rows, sc).join(some.select("scenario_id"), "scenario_id", "left_semi")
    part = scenarios.scenario_sweep(rows, some)
    a = sorted(tuple(r) for r in whole.collect())
    b = sorted(tuple(r) for r in part.collect())
    assert len(a) == len(b) and all(
        x[:2] == y[:2] and all(u == v or math.isclose(u, v, rel_tol=1e-12) for u, v in zip(x[2:], y[2:]) if u is not None)
        for x, y in zip(a, b)
    )


def _rank_ok(values, q, got, tol):
    n = len(values)
    ranks = [i for i, v in enumerate(sorted(values)) if v == got]
    return ranks and any(abs(r - q * (n - 1)) <= tol * n for r in ranks)


def test_approximate_price_percentiles_are_within_rank_error(spark, rows):
    approx = {(r["zone_id"], r["hour"]): r for r in profiles.hourly_price_distribution_approx(rows).collect()}
    prices = {}
    for r in rows.where("actual_price IS NOT NULL").select("zone_id", "hour", "actual_price").collect():
        prices.setdefault((r[0], r[1]), []).append(float(r[2]))
    assert set(approx) == set(prices)
    for key, values in prices.items():
        for q, name in zip(profiles.PRICE_QUANTILES, profiles.QUANTILE_NAMES):
            assert _rank_ok(values, q, approx[key][name], 0.01), (key, name)
        assert math.isclose(approx[key]["mean"], sum(values) / len(values), rel_tol=1e-9)


def test_approximate_hydro_caps_are_within_rank_error(spark):
    root = data_dir(ROOT)
    approx = {(r["zone_id"], r["month"]): r for r in plans.derive_hydro_caps_approx(spark, root).collect()}
    exact = {(r["zone_id"], r["month"]): r for r in plans.derive_hydro_caps(spark, root).collect()}
    assert approx.keys() == exact.keys()
    values = {}
    gen = spark.read.parquet(f"{root}/stored_generation.parquet").where("hydro_mw IS NOT NULL")
    for r in gen.select("zone_id", F.month("datetime"), "hydro_mw").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for key, v in values.items():
        assert approx[key]["hours"] == len(v) == exact[key]["hours"]
        assert _rank_ok(v, 0.95, approx[key]["hydro_seasonal_max_mw"], 0.01)


def test_ranking_keeps_ties_and_matches_a_global_rank(spark):
    data = [(2020, z, float(v)) for z, v in enumerate([5, 9, 9, 1, 7, 9, 3, 3, 8, 2, 6, 6])]
    annual = spark.createDataFrame(data, "year INT, zone_id BIGINT, cost_delta DOUBLE").withColumn(
        "co2_tonnes", F.lit(1.0)
    )
    for buckets in (1, 3, 64):
        got = {(r["zone_id"], r["rank"]) for r in zone_savings_ranking(annual, k=4, buckets=buckets).collect()}
        assert got == {(1, 1), (2, 1), (5, 1), (8, 4)}, buckets


OUTPUT_TYPES = {
    "annual_summary": "zone_id:bigint,year:int,avg_actual_price:double,avg_gas_fill_mw:double,avg_demand_mw:double,avg_nuclear_mw:double,co2_tonnes:decimal(28,2),cost_delta:decimal(28,2)",
    "fact_counterfactual": "zone_id:bigint,datetime:timestamp_ntz,nuclear_mw:int,gas_mw:int,hydro_mw:int,wind_mw:int,solar_mw:int,biofuel_mw:int,total_mw:int,ontario_demand_mw:int,actual_price:decimal(10,4),nuclear_gap_mw:int,hydro_headroom_mw:int,hydro_fill_mw:int,gas_fill_mw:int,import_fill_mw:int,counterfactual_price:decimal(18,4),counterfactual_price_low:decimal(18,4),counterfactual_price_high:decimal(18,4),price_delta:decimal(18,4),cost_delta_dollars:decimal(18,2),co2_avoided_kg:bigint,co2_avoided_tonnes:decimal(18,2)",
    "annual_real_cost": "zone_id:bigint,year:int,cost_delta:decimal(28,2),cpi:decimal(4,2),cost_real:decimal(33,4)",
    "price_extremes": "zone_id:bigint,year:int,negative_hours:bigint,spike_hours:bigint,max_price:decimal(10,4)",
    "capacity_factor": "zone_id:bigint,year:int,mean_nuclear_mw:bigint,capacity_factor_pct:double,benchmark_pct:int",
    "derive_hydro_caps": "zone_id:bigint,month:int,month_name:string,hydro_seasonal_max_mw:int,hours:bigint",
    "zone_savings_ranking": "year:int,zone_id:bigint,rank:int,cost_delta:decimal(28,2),co2_tonnes:decimal(28,2)",
    "monthly_summary": "zone_id:bigint,year:int,month:int,period:date,avg_actual_price:double,avg_gas_fill_mw:double,avg_demand_mw:double,avg_nuclear_mw:double,co2_tonnes:decimal(28,2),cost_delta:decimal(28,2)",
    "coverage_summary": "zone_id:bigint,rows:bigint,first_hour:timestamp_ntz,last_hour:timestamp_ntz,first_priced_hour:timestamp_ntz,last_priced_hour:timestamp_ntz",
    "share_price_correlations": "zone_id:bigint,pair:string,r:double,cells:bigint",
    "hourly_correlations": "zone_id:bigint,pair:string,n:bigint,r:double,t:double",
    "heatmap_extremes": "zone_id:bigint,metric:string,extreme:string,month:int,hour:int,value:double",
    "refurbishment_impact": "outage_id:bigint,zone_id:bigint,unit:string,hours_in:bigint,hours_out:bigint,nuclear_in:double,nuclear_out:double,gas_in:double,gas_out:double,price_in:double,price_out:double",
    "scenario_sweep": "scenario_id:bigint,zone_id:bigint,avg_scenario_price:double,avg_actual_price:double,price_premium:double,annual_cost_billions:double,annual_co2_mt:double,avg_gas_fill_mw:double,years:bigint",
}


@pytest.mark.parametrize("name", sorted(OUTPUT_TYPES))
def test_output_columns_and_types(spark, name):
    df = getattr(plans, name)(spark, data_dir("sf0.001"))
    assert ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields) == OUTPUT_TYPES[name]


def test_plans_prune_years_and_broadcast_lookups(spark):
    df = plans.annual_summary(spark, data_dir(ROOT))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("size", [1, 24, 199, 200, 5000])
def test_ranked_quantiles_are_the_nearest_ranks(spark, size):
    # made-up prices, half of them repeated
    values = [((i * 7919) % size // 2) / 100.0 for i in range(size)]
    df = spark.createDataFrame([(1, v) for v in values], "g INT, v DOUBLE")
    out = profiles.ranked_quantiles(df, ["g"], "v", profiles.PRICE_QUANTILES, profiles.QUANTILE_NAMES).first()
    for q, name in zip(profiles.PRICE_QUANTILES, profiles.QUANTILE_NAMES):
        assert out[name] == sorted(values)[math.floor(q * (size - 1) + 0.5)], name
    assert out["n"] == size and math.isclose(out["total"], sum(values), abs_tol=1e-6)


def test_reports_read_only_the_tables_they_need(spark):
    root = data_dir("sf0.001")
    scans = lambda df: {n for n in ("generation", "demand", "price") if any(f"stored_{n}.parquet" in f for f in df.inputFiles())}
    assert scans(plans.hourly_mix(spark, root)) == {"generation"}
    assert scans(plans.month_hour_heatmap(spark, root)) == {"generation", "price"}


def test_two_hours_correlate_exactly_and_have_no_t(spark):
    rows = spark.createDataFrame([(1, 10, 70, 100, 3.1), (1, 20, 30, 90, 7.7)], "zone_id INT, gas_mw INT, nuclear_mw INT, total_mw INT, actual_price DOUBLE")
    out = {r["pair"]: (r["n"], r["r"], r["t"]) for r in profiles.hourly_correlations(rows).collect()}
    assert out == {"gas_price": (2, 1.0, None), "nuclear_price": (2, -1.0, None), "nuclear_gas": (2, -1.0, None)}


def test_import_runs_end_at_gaps(spark):
    hours = [("2016-12-31 22:00", 5), ("2016-12-31 23:00", 9), ("2017-01-01 00:00", 9), ("2017-01-01 02:00", 1), ("2017-01-01 03:00", 0), ("2017-01-01 04:00", None)]
    rows = spark.createDataFrame(hours, "t STRING, import_fill_mw INT").selectExpr("1L AS zone_id", "CAST(t AS TIMESTAMP_NTZ) AS datetime", "import_fill_mw")
    out = sorted(tuple(str(x) for x in r) for r in emissions.import_runs(rows).collect())
    assert out == [
        ("1", "2016-12-31 22:00:00", "2017-01-01 00:00:00", "3", "23", "9", "2016-12-31 23:00:00"),
        ("1", "2017-01-01 02:00:00", "2017-01-01 02:00:00", "1", "1", "1", "2017-01-01 02:00:00"),
    ]


def test_carbon_footprint_of_one_hour(spark):
    gen = spark.createDataFrame([(1, 100, 10, 20, 5, 5, 10)], "zone_id LONG, nuclear_mw INT, gas_mw INT, hydro_mw INT, wind_mw INT, solar_mw INT, biofuel_mw INT")
    gen = gen.selectExpr("*", "TIMESTAMP_NTZ'2016-03-01 05:00:00' AS datetime")
    caps = spark.createDataFrame([(1, 3, 50)], "zone_id LONG, month INT, hydro_seasonal_max_mw INT")
    kinds = [("NUCLEAR", 10, False, False), ("GAS", 500, False, True), ("HYDRO", 20, True, True), ("WIND", 10, True, False), ("SOLAR", 40, True, False), ("BIOFUEL", 200, False, False)]
    factors = spark.createDataFrame(kinds, "fuel STRING, co2_factor_gco2_per_kwh INT, is_renewable BOOLEAN, included_in_counterfactual BOOLEAN")
    got = emissions.carbon_footprint(gen, caps, factors).first()
    # 30 MW of spare hydro and 70 MW of gas replace 100 MW of nuclear.
    made, replaced = 1000 + 5000 + 400 + 50 + 200 + 2000, 5000 + 400 + 50 + 200 + 2000 + 30 * 20 + 70 * 500
    want = (1, 2016, made / 1000, replaced / 1000, made / 150, replaced / 150, 100 * 30 / 150)
    assert all(math.isclose(a, b) for a, b in zip(got, want))
    assert emissions.carbon_footprint(gen, caps, factors.where("fuel != 'WIND'")).first()["renewable_share_pct"] is None
