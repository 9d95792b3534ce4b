"""Model constants, gathered in one frozen dataclass so every job can be re-run with other values."""

from __future__ import annotations

from dataclasses import dataclass

# The six generation fuels of a report, in report order. Names are matched exactly (upper case).
FUELS: tuple[str, ...] = ("NUCLEAR", "GAS", "HYDRO", "WIND", "SOLAR", "BIOFUEL")

# English month names, January first, for seasonal tables.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def fuel_column(fuel: str) -> str:
    """Stored column of a fuel: ``NUCLEAR`` -> ``nuclear_mw``."""
    return f"{fuel.lower()}_mw"


FUEL_COLUMNS: tuple[str, ...] = tuple(fuel_column(f) for f in FUELS)


@dataclass(frozen=True)
class ModelParams:
    """Settings of the replacement model and of the reports built on it.

    Defaults: gas at 95 $/MWh (70 low, 120 high), a 10,500 MW gas
    fleet, 490 kg CO2 per gas MWh against 12 for nuclear, a 13,500 MW nuclear fleet and an 85 %
    capacity-factor benchmark.
    """

    gas_cost: int = 95
    gas_cost_low: int = 70
    gas_cost_high: int = 120
    gas_fleet_max_mw: int = 10500
    gas_co2_kg_per_mwh: int = 490
    nuclear_co2_kg_per_mwh: int = 12
    gas_co2_t_per_mwh_low: float = 0.410
    gas_co2_t_per_mwh_high: float = 0.650
    nuclear_co2_t_per_mwh: float = 0.012
    nuclear_fleet_mw: int = 13500
    capacity_benchmark_pct: int = 85
    tonnes_co2_per_car_year: float = 4.6
    year_from: int = 2015
    year_to: int = 2024


@dataclass(frozen=True)
class IngestParams:
    """Batch acceptance rules of the three report feeds."""

    min_rows: int = 8352
    min_rows_2025: int = 2800
    price_warn_high: int = 2000
    price_warn_low: int = -200


DEFAULT_MODEL = ModelParams()
DEFAULT_INGEST = IngestParams()
