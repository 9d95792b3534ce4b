"""The hourly fact table and the counterfactual mart built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.functions.columns import in_years
from gridmeld.operators import dispatch
from gridmeld.operators.staging import stg_demand, stg_generation, stg_price
from gridmeld.params import DEFAULT_MODEL, FUEL_COLUMNS, ModelParams

FACT_COLUMNS = (
    "zone_id", "datetime", *FUEL_COLUMNS, "total_mw", "ontario_demand_mw", "hoep",
)
FILL_COLUMNS = (
    "nuclear_gap_mw", "hydro_headroom_mw", "hydro_fill_mw", "gas_fill_mw", "import_fill_mw",
)
MONEY_COLUMNS = (
    "counterfactual_price", "counterfactual_price_low", "counterfactual_price_high",
    "price_delta", "cost_delta_dollars",
)
MART_COLUMNS = (
    "zone_id", "datetime", *FUEL_COLUMNS, "total_mw", "ontario_demand_mw", "actual_price",
    *FILL_COLUMNS, *MONEY_COLUMNS, "co2_avoided_kg", "co2_avoided_tonnes",
)


def fact_grid_demand(
    stored_generation: DataFrame, stored_demand: DataFrame, stored_price: DataFrame
) -> DataFrame:
    """Generation hours left-joined to demand and known prices on (zone, hour).

    Both joins use the same key, so each input is shuffled once and the second join reuses the
    first one's partitioning. Hours with demand or price but no generation do not appear.
    """
    demand = stg_demand(stored_demand).select("zone_id", "datetime", "ontario_demand_mw")
    return (
        stg_generation(stored_generation)
        .join(demand, ["zone_id", "datetime"], "left")
        .join(stg_price(stored_price), ["zone_id", "datetime"], "left")
        .select(*FACT_COLUMNS)
    )


def hourly_hydro_headroom(stored_generation: DataFrame, hydro_caps: DataFrame) -> DataFrame:
    """Each generation hour with its month's hydro ceiling and the spare hydro below it."""
    hours = dispatch.attach_hydro_caps(
        stored_generation.select("zone_id", "datetime", "hydro_mw"), hydro_caps
    )
    return hours.select(
        "zone_id", "datetime", "month", "hydro_mw", "hydro_cap_mw",
        dispatch.hydro_headroom(F.col("hydro_cap_mw"), F.col("hydro_mw")).alias(
            "hydro_headroom_mw"
        ),
    )


def merit_order_fills(
    stored_generation: DataFrame, hydro_caps: DataFrame, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    hours = dispatch.attach_hydro_caps(
        stored_generation.select("zone_id", "datetime", "nuclear_mw", "gas_mw", "hydro_mw"),
        hydro_caps,
    )
    return dispatch.with_merit_order(hours, params).select(
        "zone_id", "datetime", "nuclear_gap_mw", "hydro_headroom_mw", "hydro_fill_mw",
        "gas_fill_mw", "import_fill_mw",
    )


def co2_avoided_hourly(
    stored_generation: DataFrame, hydro_caps: DataFrame, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    hours = dispatch.attach_hydro_caps(
        stored_generation.select("zone_id", "datetime", "nuclear_mw", "gas_mw", "hydro_mw"),
        hydro_caps,
    )
    df = dispatch.with_merit_order(hours, params)
    return df.select(
        "zone_id", "datetime", "gas_fill_mw", "nuclear_mw",
        *[e.alias(k) for k, e in dispatch.co2_columns(params).items()],
    )


def counterfactual_from_fact(
    fact: DataFrame, hydro_caps: DataFrame, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """The counterfactual mart from fact rows and per-zone monthly hydro ceilings."""
    df = dispatch.attach_hydro_caps(fact.withColumnRenamed("hoep", "actual_price"), hydro_caps)
    df = dispatch.with_merit_order(df, params)
    df = df.withColumns(dispatch.money_columns(params))
    df = df.withColumns(dispatch.co2_columns(params))
    return df.select(*MART_COLUMNS)


def fact_counterfactual(
    stored_generation: DataFrame,
    stored_demand: DataFrame,
    stored_price: DataFrame,
    hydro_caps: DataFrame,
    params: ModelParams = DEFAULT_MODEL,
) -> DataFrame:
    """Per generation hour: replacement fills, counterfactual prices, cost change and CO2."""
    fact = fact_grid_demand(stored_generation, stored_demand, stored_price)
    return counterfactual_from_fact(fact, hydro_caps, params)


def counterfactual_prices(mart: DataFrame) -> DataFrame:
    return mart.select(
        "zone_id", "datetime", "actual_price", "ontario_demand_mw", "gas_fill_mw", *MONEY_COLUMNS
    )


def restrict_years(df: DataFrame, year_from: int, year_to: int, ts: str = "datetime") -> DataFrame:
    """Rows whose hour lies in ``[year_from, year_to]``; the range filter reaches the scan."""
    return df.where(in_years(ts, year_from, year_to))


def with_calendar(mart: DataFrame) -> DataFrame:
    """Add calendar ``year``, ``month`` (1-12) and ``hour`` (0-23) of the hour."""
    return mart.withColumns({
        "year": F.year("datetime"),
        "month": F.month("datetime"),
        "hour": F.hour("datetime"),
    })


def priced_hours(stored_generation: DataFrame, stored_price: DataFrame) -> DataFrame:
    """Generation hours with their known prices as ``actual_price``, as the mart has them."""
    prices = stg_price(stored_price).withColumnRenamed("hoep", "actual_price")
    return stg_generation(stored_generation).join(prices, ["zone_id", "datetime"], "left")


def generation_rows(
    stored_generation: DataFrame, stored_price: DataFrame | None = None, year_from: int = 2015, year_to: int = 2024
) -> DataFrame:
    """The mart's generation hours with calendar parts, and with ``actual_price`` if prices are given.

    For reports on output and prices alone: tables that they do not need are not read.
    """
    hours = restrict_years(stored_generation, year_from, year_to)
    if stored_price is None:
        return with_calendar(stg_generation(hours))
    return with_calendar(priced_hours(hours, restrict_years(stored_price, year_from, year_to)))


def analysis_rows(
    stored_generation: DataFrame,
    stored_demand: DataFrame,
    stored_price: DataFrame,
    hydro_caps: DataFrame,
    year_from: int | None = None,
    year_to: int | None = None,
    params: ModelParams = DEFAULT_MODEL,
) -> DataFrame:
    """Counterfactual rows of the analysis years, with calendar parts.

    The year range is applied to each stored table before the joins, so every scan prunes.
    """
    y0 = params.year_from if year_from is None else year_from
    y1 = params.year_to if year_to is None else year_to
    mart = fact_counterfactual(
        restrict_years(stored_generation, y0, y1),
        restrict_years(stored_demand, y0, y1),
        restrict_years(stored_price, y0, y1),
        hydro_caps,
        params,
    )
    return with_calendar(mart)
