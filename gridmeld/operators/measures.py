"""Means and totals of the mart's measures, over hours or over stored summary cells.

A cell holds the sum and the count of every measure for one zone, year, month and hour of day. Sums
and counts can be added up further, so any report made of means and totals gives the same figures from
cells as from hours, with about a thirtieth of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeld.functions.columns import ratio_pct
from gridmeld.params import FUEL_COLUMNS

CELL = ("zone_id", "year", "month", "hour")
SHARES = {"nuclear_share_pct": "nuclear_mw", "gas_share_pct": "gas_mw"}
MEASURES = (
    *FUEL_COLUMNS, *SHARES, "actual_price", "ontario_demand_mw", "gas_fill_mw", "co2_avoided_tonnes", "cost_delta_dollars",
)


class OverHours:
    """Aggregates for a frame with one row per hour."""

    @staticmethod
    def value(name: str) -> Column:
        return ratio_pct(SHARES[name], "total_mw") if name in SHARES else F.col(name)

    def total(self, name: str) -> Column:
        return F.sum(self.value(name))

    def count(self, name: str) -> Column:
        return F.count(self.value(name))

    def mean(self, name: str) -> Column:
        """Mean of the known values as DOUBLE; NULL if there are none."""
        return self.total(name).cast("double") / F.nullif(self.count(name), F.lit(0))


class OverCells(OverHours):
    """The same aggregates for a frame of summary cells."""

    def total(self, name: str) -> Column:
        return F.sum(f"{name}_sum")

    def count(self, name: str) -> Column:
        return F.sum(f"{name}_n")


HOURS, CELLS = OverHours(), OverCells()


def summary_cells(rows: DataFrame) -> DataFrame:
    """Sum and count of every measure per zone, year, month and hour of day."""
    return rows.groupBy(*CELL).agg(
        *[x for m in MEASURES for x in (HOURS.total(m).alias(f"{m}_sum"), HOURS.count(m).alias(f"{m}_n"))]
    )
