"""What history says about the cost of gas power, and about surplus baseload output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.params import DEFAULT_MODEL, ModelParams

KEYS = ("zone_id", "year")


def calibrate_gas_cost(rows: DataFrame, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Per zone and year, the gas cost that prices imply, and the cost of losing nuclear at that cost.

    The price is taken as a mix in which gas counts by its share of demand: a straight line through
    all hours gives its value where gas covers the whole demand. Without two different shares there
    is no line, and what depends on it is NULL.
    """
    known = rows.where("actual_price IS NOT NULL AND gas_mw IS NOT NULL AND ontario_demand_mw > 0")
    price, share = F.col("actual_price").cast("double"), F.col("gas_mw") / F.col("ontario_demand_mw")
    fill = F.col("gas_fill_mw").cast("double")
    sums = known.groupBy(*KEYS).agg(
        F.count("*").alias("hours"),
        F.avg(price).alias("price"), F.avg(share).alias("share"),
        F.when(F.min(share) < F.max(share), F.covar_pop(price, share) / F.var_pop(share)).alias("slope"),
        F.sum(fill).alias("fill"), F.sum(fill * price).alias("value"),
    )
    implied = F.col("price") + F.col("slope") * (1 - F.col("share"))
    return sums.withColumn("implied_gas_cost", implied).select(
        *KEYS, "hours", "implied_gas_cost",
        F.col("implied_gas_cost").between(params.gas_cost_low, params.gas_cost_high).alias("in_range"),
        (params.gas_cost * F.col("fill") - F.col("value")).alias("cost_assumed"),
        (F.col("implied_gas_cost") * F.col("fill") - F.col("value")).alias("cost_implied"),
    )


def surplus_baseload(rows: DataFrame) -> DataFrame:
    """Per zone and year, hours when nuclear and hydro exceed demand, and what getting rid of it cost.

    The excess is paid for where the price is negative. ``net_savings`` is what nuclear saved
    consumers in the year, less these payments.
    """
    excess = F.col("nuclear_mw").cast("long") + F.col("hydro_mw") - F.col("ontario_demand_mw")
    known = F.col("nuclear_mw").isNotNull() & F.col("hydro_mw").isNotNull() & (F.col("ontario_demand_mw") != 0)
    surplus = F.when(known, F.greatest(excess, F.lit(0)))
    negative = F.coalesce(F.col("actual_price") < 0, F.lit(False))
    paid = surplus.cast("decimal(12,0)") * -F.col("actual_price")
    sums = rows.groupBy(*KEYS).agg(
        F.count(surplus).alias("hours"),
        F.count_if(surplus > 0).alias("surplus_hours"),
        F.sum(surplus).alias("surplus_mwh"),
        F.count_if(known & negative).alias("negative_hours"),
        F.count_if((surplus > 0) & negative).alias("explained_hours"),
        F.coalesce(F.sum(F.when((surplus > 0) & negative, paid)), F.lit(0)).cast("decimal(28,4)").alias("paid_dollars"),
        F.coalesce(F.sum("cost_delta_dollars"), F.lit(0)).cast("decimal(28,4)").alias("saved"),
    )
    return sums.where("hours > 0").select(
        *KEYS, "surplus_hours", "surplus_mwh", "negative_hours", "explained_hours", "paid_dollars",
        (F.col("saved") - F.col("paid_dollars")).cast("decimal(28,4)").alias("net_savings"),
    )
