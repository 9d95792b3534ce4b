"""Declared schemas of the report and stored tables, so no scan has to infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_REPORT_FILE = [
    T.StructField("file_path", T.StringType()),
]
_BATCH = [
    T.StructField("zone_id", T.LongType()),
    T.StructField("source_year", T.ShortType()),
    T.StructField("landed_at", T.TimestampType()),
]

ENERGY_VALUE = T.StructType([
    T.StructField("output_quality", T.IntegerType()),
    T.StructField("output", T.IntegerType()),
])
FUEL_READING = T.StructType([
    T.StructField("fuel", T.StringType()),
    T.StructField("energy_value", ENERGY_VALUE),
])
HOUR_ELEMENT = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("fuel_total", T.ArrayType(FUEL_READING)),
])

GEN_REPORT_DAYS = T.StructType(
    _REPORT_FILE
    + [T.StructField("element_index", T.IntegerType())]
    + _BATCH
    + [
        T.StructField("day", T.StringType()),
        T.StructField("hourly_data", T.ArrayType(HOUR_ELEMENT)),
    ]
)

_LINE = _REPORT_FILE + [T.StructField("line_no", T.IntegerType())] + _BATCH

DEMAND_REPORT_LINES = T.StructType(
    _LINE
    + [
        T.StructField(c, T.StringType())
        for c in ("col_date", "col_hour", "col_market_demand", "col_ontario_demand")
    ]
)

PRICE_REPORT_LINES = T.StructType(
    _LINE
    + [
        T.StructField(c, T.StringType())
        for c in (
            "col_date", "col_hour", "col_hoep", "col_h1_predispatch", "col_h2_predispatch",
            "col_h3_predispatch", "col_or_10_sync", "col_or_10_nonsync", "col_or_30",
        )
    ]
)

_KEY = [
    T.StructField("zone_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
]
_LINEAGE = [
    T.StructField("source_year", T.ShortType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
]

STORED_GENERATION = T.StructType(
    _KEY
    + [
        T.StructField(c, T.IntegerType())
        for c in ("nuclear_mw", "gas_mw", "hydro_mw", "wind_mw", "solar_mw", "biofuel_mw")
    ]
    + _LINEAGE
)
STORED_DEMAND = T.StructType(
    _KEY
    + [
        T.StructField("ontario_demand_mw", T.IntegerType()),
        T.StructField("market_demand_mw", T.IntegerType()),
    ]
    + _LINEAGE
)
STORED_PRICE = T.StructType(_KEY + [T.StructField("hoep", T.DecimalType(10, 4))] + _LINEAGE)

HYDRO_CAPS = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("hydro_seasonal_max_mw", T.IntegerType()),
])
UNIT_OUTAGES = T.StructType([
    T.StructField("outage_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("unit", T.StringType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
])
DEFLATORS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("cpi", T.DecimalType(4, 2)),
])
FUEL_CO2_FACTORS = T.StructType([
    T.StructField("fuel", T.StringType()),
    T.StructField("co2_factor_gco2_per_kwh", T.IntegerType()),
    T.StructField("is_nuclear", T.BooleanType()),
    T.StructField("is_renewable", T.BooleanType()),
    T.StructField("included_in_counterfactual", T.BooleanType()),
])
SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("reduction_pct", T.IntegerType()),
    T.StructField("gas_cost", T.IntegerType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gen_report_days": GEN_REPORT_DAYS,
    "demand_report_lines": DEMAND_REPORT_LINES,
    "price_report_lines": PRICE_REPORT_LINES,
    "stored_generation": STORED_GENERATION,
    "stored_demand": STORED_DEMAND,
    "stored_price": STORED_PRICE,
    "hydro_caps": HYDRO_CAPS,
    "unit_outages": UNIT_OUTAGES,
    "deflators": DEFLATORS,
    "fuel_co2_factors": FUEL_CO2_FACTORS,
    "scenarios": SCENARIOS,
}
