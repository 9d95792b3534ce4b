"""Redone dispatch against a loop over hours, gas cost and surplus figures, and data tests, on rows
made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from gridmeld.operators import costs, data_tests, parse, redispatch, scenarios
from gridmeld.operators.redispatch import Tier, merit_order
from gridmeld.plans import marts
from gridmeld.schemas import DEMAND_REPORT_LINES, PRICE_REPORT_LINES
from tests.conftest import data_dir

HOURS = (
    "zone_id LONG, year INT, nuclear_mw INT, gas_mw INT, hydro_mw INT, hydro_headroom_mw INT, gas_fill_mw INT, "
    "nuclear_gap_mw INT, actual_price DECIMAL(10,4), ontario_demand_mw INT"
)
SCENARIOS = "scenario_id LONG, reduction_pct INT, gas_cost INT, year_from INT, year_to INT"


@pytest.fixture(scope="module")
def hours():
    rng = random.Random(2)
    rows = []
    for _ in range(500):
        n, g = rng.choice([None, 0, -5, 800, 3000, 9000, 12000]), rng.choice([None, 0, 2000, 9900, 10600])
        head = rng.choice([0, 0, 300, 2500])
        fill = min(max((n or 0) - head, 0), max(10500 - g, 0) if g is not None else 0)
        price = rng.choice([None, Decimal("-3.5"), Decimal("21.25"), Decimal("140")])
        rows.append((rng.choice([1, 2]), rng.choice([2015, 2016, 2018]), n, g, 100, head, fill, n, price, rng.choice([None, 0, 9000, 15000])))
    return rows


def _dispatched(rows, pct, cost, rooms):
    """The scenario's figures by dispatching every hour; ``rooms`` are the tiers' rooms in an hour."""
    fills, last, priced, price, total, co2 = [], 0, 0, 0.0, 0.0, 0.0
    for row in rows:
        n, limits = row[2], rooms(row)
        rest = None if n is None else n * pct / 100
        taken = []
        for room in limits:
            take = min(rest, room) if rest is not None else 0 if taken else room
            take = max(take, 0) if taken else take
            taken.append(take)
            rest = None if rest is None else rest - take
        taken.append(max(rest or 0, 0))
        fills.append(taken)
        last += n is not None and n * pct > 100 * sum(limits) and n > 0
        gas, p, d = taken[1], row[8], row[9]
        if p is not None and d:
            priced, price, total = priced + 1, price + float(p) + gas / d * (cost - float(p)), total + gas * (cost - float(p))
        co2 += 0 if n is None else 490 * gas - 12 * n * pct / 100
    years = len({r[1] for r in rows})
    means = [sum(x) / len(rows) for x in zip(*fills)]
    return [*means, last, price / priced if priced else None, total / years / 1e9, co2 / years / 1e9, years]


@pytest.mark.parametrize("more", [0, 1])
def test_redone_dispatch_equals_a_loop_over_hours(spark, hours, more):
    asked = [(k, pct, cost, *years) for k, (pct, cost, years) in enumerate(
        (pct, cost, years) for pct in (0, 5, 35, 100) for cost in (70, 120) for years in ((2015, 2015), (2015, 2018), (2017, 2017), (2018, 2015))
    )]
    tiers = merit_order()
    rooms = lambda r: [r[5], max(10500 - r[3], 0) if r[3] is not None else 0]
    if more:  # a further tier is one more entry
        tiers = (*tiers[:2], Tier("storage", "700"), tiers[2])
        rooms = lambda r, known=rooms: [*known(r), 700]
    got = redispatch.redispatch_scenarios(
        spark.createDataFrame(hours, HOURS), spark.createDataFrame(asked, SCENARIOS), tiers=tiers
    ).collect()
    want = {}
    for k, pct, cost, first, last in asked:
        for zone in (1, 2):
            rows = [r for r in hours if r[0] == zone and first <= r[1] <= last]
            if rows:
                want[k, zone] = _dispatched(rows, pct, cost, rooms)
    assert {(r["scenario_id"], r["zone_id"]) for r in got} == set(want)
    for row in got:
        assert list(row)[2:] == pytest.approx(want[row["scenario_id"], row["zone_id"]], rel=1e-9, abs=1e-12)


def test_without_all_nuclear_both_kinds_of_scenario_agree(spark, hours):
    known = spark.createDataFrame([r for r in hours if r[2] is not None and r[2] >= 0], HOURS)
    asked = spark.createDataFrame([(1, 100, 95, 2015, 2018), (2, 100, 70, 2016, 2016)], SCENARIOS)
    shared = ["scenario_id", "zone_id", "avg_gas_fill_mw", "avg_scenario_price", "annual_cost_billions", "annual_co2_mt", "years"]
    a, b = (sorted(tuple(r) for r in f(known, asked).select(*shared).collect()) for f in (redispatch.redispatch_scenarios, scenarios.scenario_sweep))
    assert len(a) == 4 and all(x == pytest.approx(y) for x, y in zip(a, b))
    assert redispatch.redispatch_scenarios(known, asked.limit(0)).count() == 0


def test_gas_cost_is_the_price_where_gas_covers_all_demand(spark):
    kind = "zone_id LONG, year INT, gas_mw INT, ontario_demand_mw INT, actual_price DOUBLE, gas_fill_mw INT"
    line = [(1, 2015, g, 1000, 20 + 0.08 * g, 500) for g in (0, 100, 250, 900)]  # 100 at a share of 1
    same = [(1, 2016, 100, 1000, 30.0, 10), (1, 2016, 200, 2000, 50.0, 10)]
    unused = [(1, 2015, None, 1000, 9.0, 1), (1, 2015, 5, 0, 9.0, 1), (1, 2015, 5, 1000, None, 1), (2, 2015, 5, None, 9.0, 1)]
    got = {r["year"]: list(r)[2:] for r in costs.calibrate_gas_cost(spark.createDataFrame(line + same + unused, kind)).collect()}
    prices = sum(r[4] for r in line)
    assert got[2015] == [4, pytest.approx(100), True, pytest.approx(500 * (4 * 95 - prices)), pytest.approx(500 * (400 - prices))]
    assert got[2016] == [2, None, None, pytest.approx(10 * (190 - 80)), None]


def test_surplus_is_paid_for_at_negative_prices(spark):
    kind = "zone_id LONG, year INT, nuclear_mw INT, hydro_mw INT, ontario_demand_mw INT, actual_price DECIMAL(10,4), cost_delta_dollars DECIMAL(18,2)"
    price = lambda x: None if x is None else Decimal(x)
    rows = [(1, 2015, 900, 300, 1000, price("-2.5"), price("10")), (1, 2015, 900, 300, 1100, price("4"), price("90")), (1, 2015, 900, 0, 1000, price("-1"), None)]
    rows += [(1, 2015, 900, 300, 1000, None, None), (1, 2015, None, 300, 10, price("-9"), price("1")), (1, 2015, 900, 300, 0, price("-9"), None), (2, 2015, 900, None, 10, price("-9"), None)]
    got = [tuple(r) for r in costs.surplus_baseload(spark.createDataFrame(rows, kind)).collect()]
    assert got == [(1, 2015, 3, 500, 2, 1, Decimal("500"), Decimal("-399"))]


def test_data_tests_count_missing_repeated_unknown_and_lost(spark):
    hour = dt.datetime(2015, 3, 1)
    fact = spark.createDataFrame([(1, hour, 5), (1, hour, None), (2, hour, 5)], "zone_id LONG, datetime TIMESTAMP_NTZ, gas_mw INT")
    caps = spark.createDataFrame([(1, 3, "March"), (1, 13, None)], "zone_id LONG, month INT, month_name STRING")
    tables = {"fact_counterfactual": fact, "fact_grid_demand": fact, "stored_demand": fact.where("zone_id = 1"), "hydro_caps": caps}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in data_tests.run_data_tests(tables).collect()}
    assert got["fact_grid_demand", "not_null", "gas_mw"] == (3, 1) and got["fact_grid_demand", "unique", "key"] == (3, 1)
    assert got["hydro_caps", "accepted_values", "month"] == (2, 1) and got["hydro_caps", "not_null", "month_name"] == (2, 1)
    assert got["fact_grid_demand", "relationships", "stored_demand"] == (3, 1)
    assert got["fact_counterfactual", "relationships", "hydro_caps"] == (3, 1)
    assert len(got) == 3 * 4 + 5 + 2
    empty = data_tests.run_data_tests({"hydro_caps": caps.limit(0)}).collect()
    assert len(empty) == 5 and all(tuple(r)[3:] == (0, 0) for r in empty)


def test_fields_beside_tabs_parse_like_clean_ones(spark):
    landed = dt.datetime(2016, 1, 1)
    demand = [("f", 1, 1, 2015, landed, "\t2015-01-02 ", "\t3", "15000\t", " \t14000 "), ("f", 2, 1, 2015, landed, "\t \t", "1", "2", "3")]
    got = parse.demand_hours(spark.createDataFrame(demand, DEMAND_REPORT_LINES)).collect()
    assert [(r["datetime"], r["market_demand_mw"], r["ontario_demand_mw"], r["parse_ok"]) for r in got] == [(dt.datetime(2015, 1, 2, 2), 15000, 14000, True)]
    price = [("f", 1, 1, 2015, landed, "2015-01-02\t", "24", "\t1,234.50\t", *[None] * 6)]
    row = parse.price_hours(spark.createDataFrame(price, PRICE_REPORT_LINES)).first()
    assert (row["hoep"], row["datetime"]) == (Decimal("1234.5"), dt.datetime(2015, 1, 2, 23))


def test_reports_read_only_the_tables_they_need(spark):
    root = data_dir("sf0.001")
    read = lambda df: {x.rsplit("/", 1)[-1].split(".")[0] for x in df.inputFiles()}
    assert read(marts.co2_sensitivity_annual(spark, root)) == read(marts.co2_sensitivity_monthly(spark, root)) == {"stored_generation", "hydro_caps"}
    assert read(marts.coverage_summary(spark, root)) == {"stored_generation", "stored_price"}
