"""gridmeld: hourly electricity-grid analytics on Spark.

Landed generation, demand and price reports are parsed, validated and loaded first-write-wins
into stored tables; the stored tables are joined into an hourly fact table; a merit-order model
estimates how hydro, gas and imports would replace nuclear output and what that does to prices,
consumer cost and CO2; and reports, profiles and what-if scenarios are computed from that mart.
Every job works on many grids (zones) at once.
"""

from gridmeld.params import DEFAULT_INGEST, DEFAULT_MODEL, FUELS, IngestParams, ModelParams

__all__ = ["DEFAULT_INGEST", "DEFAULT_MODEL", "FUELS", "IngestParams", "ModelParams"]
