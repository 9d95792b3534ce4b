"""Staging views of the stored tables: lineage columns dropped, generation total added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.params import FUEL_COLUMNS

KEY = ("zone_id", "datetime")


def total_generation(df: DataFrame) -> F.Column:
    """Sum of the six fuels; NULL when any of them is NULL."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in FUEL_COLUMNS])


def stg_generation(stored_generation: DataFrame) -> DataFrame:
    return stored_generation.select(
        *KEY, *FUEL_COLUMNS, total_generation(stored_generation).alias("total_mw")
    )


def stg_demand(stored_demand: DataFrame) -> DataFrame:
    return stored_demand.select(*KEY, "ontario_demand_mw", "market_demand_mw")


def stg_price(stored_price: DataFrame) -> DataFrame:
    """Hours with a known price; zeros, negatives and spikes are kept."""
    return stored_price.where(F.col("hoep").isNotNull()).select(*KEY, "hoep")
