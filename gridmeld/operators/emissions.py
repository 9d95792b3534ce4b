"""Emissions from per-fuel factors, and the hours in which a grid without nuclear would need imports."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeld.functions.columns import dec, round_money
from gridmeld.operators import dispatch, marts
from gridmeld.params import DEFAULT_MODEL, FUEL_COLUMNS, FUELS, ModelParams


def _factor(factors: DataFrame, fuel: str) -> Column:
    """The factor of exactly this fuel, or NULL, as a scalar subquery."""
    return factors.where(F.col("fuel") == fuel).agg(F.max("co2_factor_gco2_per_kwh")).scalar()


def co2_from_factors(
    stored_generation: DataFrame, hydro_caps: DataFrame, factors: DataFrame, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """Per generation hour: CO2 of the gas that would replace nuclear, less nuclear's own (g/kWh are kg/MWh)."""
    hours = dispatch.attach_hydro_caps(
        stored_generation.select("zone_id", "datetime", "nuclear_mw", "gas_mw", "hydro_mw"), hydro_caps
    )
    hours = dispatch.with_merit_order(hours, params).select(
        "zone_id", "datetime", "gas_fill_mw", "nuclear_mw",
        _factor(factors, "GAS").alias("gas_factor"), _factor(factors, "NUCLEAR").alias("nuclear_factor"),
    )
    kg = F.col("gas_factor").cast("long") * F.col("gas_fill_mw") - F.col("nuclear_factor").cast("long") * F.col("nuclear_mw")
    tonnes = round_money(dec("co2_avoided_kg", 20) / F.lit(1000), 2)
    return hours.withColumn("co2_avoided_kg", kg).withColumn("co2_avoided_tonnes", tonnes)


def carbon_footprint(
    stored_generation: DataFrame, hydro_caps: DataFrame, factors: DataFrame,
    year_from: int = 2015, year_to: int = 2024, params: ModelParams = DEFAULT_MODEL,
) -> DataFrame:
    """Per zone and year: emissions and intensity as generated and with nuclear replaced, and the renewable share.

    Hours with a missing fuel value are left out. Output is summed first; the factors then apply to
    one row per zone and year. All figures are NULL if one of the six fuels has no factor row.
    """
    hours = marts.restrict_years(stored_generation, year_from, year_to).dropna(subset=list(FUEL_COLUMNS))
    hours = dispatch.with_merit_order(dispatch.attach_hydro_caps(hours, hydro_caps), params)
    sums = hours.groupBy("zone_id", F.year("datetime").alias("year")).agg(
        *[F.sum(c).cast("double").alias(c) for c in (*FUEL_COLUMNS, "hydro_fill_mw", "gas_fill_mw")]
    )
    entry = F.struct(
        "fuel",
        F.struct(
            F.col("co2_factor_gco2_per_kwh").cast("double").alias("kg"),
            F.col("is_renewable").cast("double").alias("renewable"),
            F.col("included_in_counterfactual").cast("double").alias("included"),
        ),
    )
    known = factors.where(F.col("fuel").isin(*FUELS)).agg(F.map_from_entries(F.collect_list(entry))).scalar()
    rows = sums.withColumn("factors", known)
    by_fuel = {fuel: F.try_element_at("factors", F.lit(fuel)) for fuel in FUELS}
    output = dict(zip(FUELS, map(F.col, FUEL_COLUMNS)))

    def total(values) -> Column:
        return reduce(add, values)

    fills = {"HYDRO": F.col("hydro_fill_mw"), "GAS": F.col("gas_fill_mw")}
    emitted = total(output[f] * by_fuel[f]["kg"] for f in FUELS)
    replaced = total(output[f] * by_fuel[f]["kg"] for f in FUELS if f != "NUCLEAR") + total(
        mw * by_fuel[f]["kg"] * by_fuel[f]["included"] for f, mw in fills.items()
    )
    made = total(output.values())
    made_without = made - output["NUCLEAR"] + total(fills.values())
    share = total(output[f] * by_fuel[f]["renewable"] for f in FUELS) * 100 / F.nullif(made, F.lit(0.0))
    complete = reduce(lambda a, b: a & b, (x.isNotNull() for x in by_fuel.values()))
    figures = {
        "co2_tonnes": emitted / 1000,
        "co2_without_nuclear_tonnes": replaced / 1000,
        "intensity": emitted / F.nullif(made, F.lit(0.0)),
        "intensity_without_nuclear": replaced / F.nullif(made_without, F.lit(0.0)),
        "renewable_share_pct": share,
    }
    return rows.select("zone_id", "year", *[F.when(complete, x).alias(name) for name, x in figures.items()])


def import_runs(fills: DataFrame) -> DataFrame:
    """Every unbroken run of hours of a zone that need imports: length, energy, peak and its first hour.

    ``fills`` are merit-order rows. A missing hour, or one without imports, ends a run. A window
    holds one zone's hours, about 100,000 in eleven years.
    """
    zone = Window.partitionBy("zone_id").orderBy("datetime")
    short = F.coalesce(F.col("import_fill_mw") > 0, F.lit(False))
    follows = (F.lag("datetime").over(zone) == F.col("datetime") - F.expr("INTERVAL 1 HOUR")) & F.lag("short").over(zone)
    marked = fills.select("zone_id", "datetime", "import_fill_mw", short.alias("short")).withColumn(
        "begins", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1)
    )
    runs = marked.withColumn("run", F.sum("begins").over(zone)).where("short").groupBy("zone_id", "run")
    peak = F.struct("import_fill_mw", -F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("datetime")))
    return runs.agg(
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("import_fill_mw").alias("import_mwh"),
        F.max("import_fill_mw").alias("peak_import_mw"),
        F.max_by("datetime", peak).alias("peak_hour"),
    ).drop("run")
