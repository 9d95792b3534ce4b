"""The replacement model on hand-made hours whose results were worked out in exact fractions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gridmeld.operators import dispatch, marts
from gridmeld.schemas import HYDRO_CAPS, STORED_DEMAND, STORED_GENERATION, STORED_PRICE

# case: nuclear, gas, hydro, month, demand, price (None = missing). Month 2 has no hydro cap.
CASES = {
    "A": (11564, 957, 3173, 1, 14960, "3.28"),
    "B": (12000, 4000, 5000, 1, 20000, "40"),
    "C": (1000, 500, 3000, 1, 12000, "20"),
    "D": (9000, 10600, 6000, 1, 24000, "150"),
    "E": (8000, 2000, 5714, 1, 16000, "1400"),
    "F": (8000, 2000, 5714, 1, 16000, "-5"),
    "G": (8000, 2000, 5714, 1, 0, "30"),
    "H": (8000, 2000, 5714, 1, 16000, None),
    "I": (8000, 2000, 3000, 2, 16000, "30"),
    "J": (1, 0, 5714, 1, 20000, "94"),
}

# case: headroom, hydro fill, gas fill, import fill, price base, low, high, delta, cost, kg, t
EXPECTED = {
    "A": (2541, 2541, 9023, 0, "58.6002", "43.5216", "73.6787", "55.3202", "827589.56", 4282502, "4282.50"),
    "B": (714, 714, 6500, 4786, "57.8750", "49.7500", "66.0000", "17.8750", "357500.00", 3041000, "3041.00"),
    "C": (2714, 1000, 0, 0, "20.0000", "20.0000", "20.0000", "0.0000", "0.00", -12000, "-12.00"),
    "D": (0, 0, 0, 9000, "150.0000", "150.0000", "150.0000", "0.0000", "0.00", -108000, "-108.00"),
    "E": (0, 0, 8000, 0, "747.5000", "735.0000", "760.0000", "-652.5000", "-10440000.00", 3824000, "3824.00"),
    "F": (0, 0, 8000, 0, "45.0000", "32.5000", "57.5000", "50.0000", "800000.00", 3824000, "3824.00"),
    "G": (0, 0, 8000, 0, None, None, None, None, None, 3824000, "3824.00"),
    "H": (0, 0, 8000, 0, None, None, None, None, None, 3824000, "3824.00"),
    "I": (0, 0, 8000, 0, "62.5000", "50.0000", "75.0000", "32.5000", "520000.00", 3824000, "3824.00"),
    "J": (0, 0, 1, 0, "94.0001", "93.9988", "94.0013", "0.0001", "1.00", 478, "0.48"),
}


def _hour(i: int, month: int) -> dt.datetime:
    return dt.datetime(2015, month, 1 + i, 5)


@pytest.fixture(scope="module")
def mart(spark):
    loaded = dt.datetime(2020, 1, 1)
    gen, dem, pri = [], [], []
    for i, (case, (n, g, h, month, d, p)) in enumerate(sorted(CASES.items())):
        ts = _hour(i, month)
        gen.append((7, ts, n, g, h, 0, 0, 0, 2015, loaded))
        dem.append((7, ts, d, d, 2015, loaded))
        pri.append((7, ts, None if p is None else Decimal(p), 2015, loaded))
    caps = [(7, 1, "January", 5714)]
    df = marts.fact_counterfactual(
        spark.createDataFrame(gen, STORED_GENERATION),
        spark.createDataFrame(dem, STORED_DEMAND),
        spark.createDataFrame(pri, STORED_PRICE),
        spark.createDataFrame(caps, HYDRO_CAPS),
    )
    rows = {r["datetime"]: r for r in df.collect()}
    return {case: rows[_hour(i, CASES[case][3])] for i, case in enumerate(sorted(CASES))}


COLUMNS = (
    "hydro_headroom_mw", "hydro_fill_mw", "gas_fill_mw", "import_fill_mw", "counterfactual_price",
    "counterfactual_price_low", "counterfactual_price_high", "price_delta", "cost_delta_dollars",
    "co2_avoided_kg", "co2_avoided_tonnes",
)


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(mart, case):
    row = mart[case]
    for col, want in zip(COLUMNS, EXPECTED[case]):
        got = row[col]
        if isinstance(want, str):
            assert got == Decimal(want), (case, col, got, want)
        else:
            assert got == want, (case, col, got, want)


def test_fills_sum_to_gap(mart):
    for case, row in mart.items():
        assert row["hydro_fill_mw"] + row["gas_fill_mw"] + row["import_fill_mw"] == row["nuclear_gap_mw"], case


def test_mart_types(spark, mart):
    row = mart["A"]
    assert isinstance(row["co2_avoided_kg"], int)
    assert row["counterfactual_price"].as_tuple().exponent == -4
    assert row["cost_delta_dollars"].as_tuple().exponent == -2


def test_a_fourth_tier_equals_a_loop_over_hours(spark):
    loaded, ceiling = dt.datetime(2020, 1, 1), 5714
    hours = [  # made up: nuclear, gas, hydro, biofuel; the best biofuel hour makes 300
        (9000, 4000, 3000, 300), (2714, 0, 3000, 0), (2800, 0, 3000, 0), (3014, 10600, 3000, 0), (20000, 10600, 6000, None), (0, 5, 5, 5),
    ]
    gen = [(7, _hour(i, 1), n, g, h, 0, 0, b, 2015, loaded) for i, (n, g, h, b) in enumerate(hours)]
    want = dict.fromkeys(("nuclear", "hydro", "biofuel", "gas", "import"), 0)
    for n, g, h, b in hours:
        rooms = {"hydro": ceiling - h, "biofuel": 300 - b if b is not None else 300, "gas": 10500 - g, "import": n}
        want["nuclear"] += n
        for tier, room in rooms.items():
            fill = min(n, max(room, 0))
            want[tier] += fill
            n -= fill
    caps = spark.createDataFrame([(7, 1, "January", ceiling)], HYDRO_CAPS)
    (row,) = dispatch.biofuel_before_gas(spark.createDataFrame(gen, STORED_GENERATION), caps).collect()
    assert row.asDict() == {"zone_id": 7, "year": 2015} | {f"{k}_mwh": v for k, v in want.items()}
