"""Merit-order replacement of lost nuclear output by an ordered list of tiers: hydro headroom first,
then gas, then imports.

Pure column arithmetic on each hour. ``greatest`` and ``least`` skip NULL arguments, so a month
without a hydro ceiling has no headroom rather than an unknown one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.functions.columns import dec, round_money
from gridmeld.params import DEFAULT_MODEL, ModelParams


def attach_hydro_caps(hours: DataFrame, caps: DataFrame, keys=("zone_id",)) -> DataFrame:
    """Left-join each hour to its zone's seasonal hydro ceiling for the hour's calendar month.

    Adds ``month`` and ``hydro_cap_mw``. Repeated cap rows are collapsed first; Spark broadcasts
    the caps or shuffles them by their size.
    """
    caps_by_month = (
        caps.groupBy(*keys, "month")
        .agg(F.max("hydro_seasonal_max_mw").alias("hydro_cap_mw"))
    )
    return hours.withColumn("month", F.month("datetime")).join(caps_by_month, [*keys, "month"], "left")


def hydro_headroom(hydro_cap: F.Column, hydro: F.Column) -> F.Column:
    return F.greatest(hydro_cap - hydro, F.lit(0))


@dataclass(frozen=True)
class Tier:
    """A source of replacement power. ``room`` is an SQL expression over the mart's columns for the
    MW it can add in an hour (never negative or NULL); the last tier has none and takes the rest."""

    name: str
    room: str | None


def merit_order(params: ModelParams = DEFAULT_MODEL) -> tuple[Tier, ...]:
    """Spare hydro first, then gas up to the fleet's limit, then imports."""
    return (
        Tier("hydro", "hydro_headroom_mw"),
        Tier("gas", f"greatest({params.gas_fleet_max_mw} - gas_mw, 0)"),
        Tier("import", None),
    )


def with_fills(hours: DataFrame, tiers: tuple[Tier, ...]) -> DataFrame:
    """Add ``<tier>_fill_mw`` for every tier: what it takes of the output that earlier ones have left.

    An hour without a nuclear value uses the first tier's whole room and no other tier.
    """
    left = F.col("nuclear_mw")
    for tier in tiers:
        name = f"{tier.name}_fill_mw"
        hours = hours.withColumn(name, left if tier.room is None else F.least(left, F.expr(tier.room)))
        left = F.greatest(left - F.col(name), F.lit(0))
    return hours


def with_merit_order(
    hours_with_caps: DataFrame, params: ModelParams = DEFAULT_MODEL, tiers: tuple[Tier, ...] | None = None
) -> DataFrame:
    """Add headroom, gap and the fill of every tier to hours carrying ``hydro_cap_mw``."""
    headroom = hydro_headroom(F.col("hydro_cap_mw"), F.col("hydro_mw"))
    hours = hours_with_caps.withColumns({"hydro_headroom_mw": headroom, "nuclear_gap_mw": F.col("nuclear_mw")})
    return with_fills(hours, tiers or merit_order(params))


def biofuel_before_gas(
    stored_generation: DataFrame, hydro_caps: DataFrame, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """Replacement energy per zone, year and tier if idle biofuel plants ran before gas.

    A zone's biofuel plants can make as much as in their best hour; a missing reading counts as none. Columns are MWh sums.
    """
    hydro, *others = merit_order(params)
    tiers = (hydro, Tier("biofuel", "coalesce(biofuel_max_mw - coalesce(biofuel_mw, 0), 0)"), *others)
    best = stored_generation.groupBy("zone_id").agg(F.max("biofuel_mw").alias("biofuel_max_mw"))
    hours = stored_generation.select("zone_id", "datetime", "nuclear_mw", "gas_mw", "hydro_mw", "biofuel_mw")
    filled = with_merit_order(attach_hydro_caps(hours, hydro_caps).join(best, "zone_id"), params, tiers)
    return filled.groupBy("zone_id", F.year("datetime").alias("year")).agg(
        F.sum("nuclear_gap_mw").alias("nuclear_mwh"), *[F.sum(f"{t.name}_fill_mw").alias(f"{t.name}_mwh") for t in tiers]
    )


def money_columns(params: ModelParams = DEFAULT_MODEL) -> dict[str, F.Column]:
    """Counterfactual prices, price change and consumer cost change, exact to the last place.

    With ``f = gas_fill / demand``: price at gas cost ``c`` is ``p + f (c - p)``, computed as
    ``(p d + g (c - p)) / d`` in DECIMAL so nothing is lost before rounding half away from zero.
    The cost change ``f (c - p) d`` equals ``g (c - p)`` exactly. All are NULL when price or
    demand is missing or demand is 0.
    """
    p = F.col("actual_price")
    d = dec("ontario_demand_mw")
    g = dec("gas_fill_mw")
    d_nz = F.nullif(d, F.lit(0).cast("decimal(10,0)"))

    def cost(c: int) -> F.Column:
        return F.lit(c).cast("decimal(10,4)")

    def price_at(c: int) -> F.Column:
        return round_money((p * d + g * (cost(c) - p)) / d_nz, 4)

    return {
        "counterfactual_price": price_at(params.gas_cost),
        "counterfactual_price_low": price_at(params.gas_cost_low),
        "counterfactual_price_high": price_at(params.gas_cost_high),
        "price_delta": round_money(g * (cost(params.gas_cost) - p) / d_nz, 4),
        "cost_delta_dollars": F.when(
            d_nz.isNotNull(), round_money(g * (cost(params.gas_cost) - p), 2)
        ),
    }


def co2_columns(params: ModelParams = DEFAULT_MODEL) -> dict[str, F.Column]:
    """CO2 that replacement gas would add net of nuclear's own, in kg (BIGINT) and tonnes."""
    kg = (
        F.lit(params.gas_co2_kg_per_mwh) * F.col("gas_fill_mw").cast("long")
        - F.lit(params.nuclear_co2_kg_per_mwh) * F.col("nuclear_mw").cast("long")
    )
    return {
        "co2_avoided_kg": kg,
        "co2_avoided_tonnes": round_money(dec(kg, 20) / F.lit(1000), 2),
    }
