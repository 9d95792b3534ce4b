"""DuckDB statements stating what the mart jobs return, used to cross-check them in tests.

Each runs over the stored tables registered as views under their own names. Money is computed
with integer arithmetic in 1e-4 units and rounded half away from zero with
``sign(x) * ((2|x| + d) // (2d))``, so the check never depends on decimal division.
"""

from __future__ import annotations

STG_GENERATION_SQL = """
SELECT zone_id, datetime, nuclear_mw, gas_mw, hydro_mw, wind_mw, solar_mw, biofuel_mw,
       nuclear_mw + gas_mw + hydro_mw + wind_mw + solar_mw + biofuel_mw AS total_mw
FROM stored_generation
"""

STG_DEMAND_SQL = """
SELECT zone_id, datetime, ontario_demand_mw, market_demand_mw FROM stored_demand
"""

STG_PRICE_SQL = """
SELECT zone_id, datetime, hoep FROM stored_price WHERE hoep IS NOT NULL
"""

FACT_GRID_DEMAND_SQL = f"""
SELECT g.zone_id, g.datetime, g.nuclear_mw, g.gas_mw, g.hydro_mw, g.wind_mw, g.solar_mw,
       g.biofuel_mw, g.total_mw, d.ontario_demand_mw, p.hoep
FROM ({STG_GENERATION_SQL}) g
LEFT JOIN stored_demand d ON d.zone_id = g.zone_id AND d.datetime = g.datetime
LEFT JOIN ({STG_PRICE_SQL}) p ON p.zone_id = g.zone_id AND p.datetime = g.datetime
"""

HOURLY_HYDRO_HEADROOM_SQL = """
SELECT g.zone_id, g.datetime, CAST(month(g.datetime) AS INTEGER) AS month, g.hydro_mw,
       c.hydro_seasonal_max_mw AS hydro_cap_mw,
       greatest(c.hydro_seasonal_max_mw - g.hydro_mw, 0) AS hydro_headroom_mw
FROM stored_generation g
LEFT JOIN hydro_caps c ON c.zone_id = g.zone_id AND c.month = month(g.datetime)
"""

_FILLS = """
WITH h AS (
  SELECT f.*, greatest(c.hydro_seasonal_max_mw - f.hydro_mw, 0) AS hydro_headroom_mw
  FROM ({fact}) f
  LEFT JOIN ({caps}) c ON c.zone_id = f.zone_id AND c.month = month(f.datetime)
), g AS (
  SELECT h.*, nuclear_mw AS nuclear_gap_mw, least(nuclear_mw, hydro_headroom_mw) AS hydro_fill_mw,
         least(greatest(nuclear_mw - hydro_headroom_mw, 0), greatest(10500 - gas_mw, 0)) AS gas_fill_mw
  FROM h
)
SELECT g.*, greatest(nuclear_mw - hydro_headroom_mw - gas_fill_mw, 0) AS import_fill_mw FROM g
"""

MERIT_ORDER_FILLS_SQL = f"""
SELECT zone_id, datetime, nuclear_gap_mw, hydro_headroom_mw, hydro_fill_mw, gas_fill_mw, import_fill_mw
FROM ({_FILLS.format(fact="SELECT * FROM stored_generation", caps="SELECT * FROM hydro_caps")})
"""

_CO2 = """
(490 * CAST(gas_fill_mw AS BIGINT) - 12 * CAST(nuclear_mw AS BIGINT))
"""


def _half_away(x: str, d: str) -> str:
    """``x / d`` rounded half away from zero, for integers with ``d > 0``."""
    return f"(sign({x}) * ((2 * abs({x}) + {d}) // (2 * {d})))"


def _money(units: str, scale: str) -> str:
    return f"CAST(CAST({units} AS DECIMAL(30,0)) * {scale} AS DECIMAL(18,{len(scale) - 2}))"


def _counterfactual(fact: str, caps: str) -> str:
    p = "CAST(CAST(actual_price * 10000 AS DECIMAL(18,0)) AS HUGEINT)"
    d = "CAST(ontario_demand_mw AS HUGEINT)"
    g = "CAST(gas_fill_mw AS HUGEINT)"
    ok = "(actual_price IS NOT NULL AND ontario_demand_mw IS NOT NULL AND ontario_demand_mw <> 0)"

    def price(c: int) -> str:
        x = f"(({p}) * {d} + {g} * ({c * 10000} - ({p}))) * sign({d})"
        return f"CASE WHEN {ok} THEN {_money(_half_away(x, f'abs({d})'), '0.0001')} END"

    delta = f"({g} * ({95 * 10000} - ({p}))) * sign({d})"
    cost = f"({g} * ({95 * 10000} - ({p})))"
    kg = _CO2.strip()
    return f"""
SELECT zone_id, datetime, nuclear_mw, gas_mw, hydro_mw, wind_mw, solar_mw, biofuel_mw, total_mw,
       ontario_demand_mw, actual_price, nuclear_gap_mw, hydro_headroom_mw, hydro_fill_mw,
       gas_fill_mw, import_fill_mw,
       {price(95)} AS counterfactual_price,
       {price(70)} AS counterfactual_price_low,
       {price(120)} AS counterfactual_price_high,
       CASE WHEN {ok} THEN {_money(_half_away(delta, f'abs({d})'), '0.0001')} END AS price_delta,
       CASE WHEN {ok} THEN {_money(_half_away(cost, '100'), '0.01')} END AS cost_delta_dollars,
       {kg} AS co2_avoided_kg,
       {_money(_half_away(kg, '10'), '0.01')} AS co2_avoided_tonnes
FROM ({_FILLS.format(fact=f"SELECT * EXCLUDE (hoep), hoep AS actual_price FROM ({fact})", caps=caps)})
"""


FACT_COUNTERFACTUAL_SQL = _counterfactual(FACT_GRID_DEMAND_SQL, "SELECT * FROM hydro_caps")

COUNTERFACTUAL_PRICES_SQL = f"""
SELECT zone_id, datetime, actual_price, ontario_demand_mw, gas_fill_mw, counterfactual_price,
       counterfactual_price_low, counterfactual_price_high, price_delta, cost_delta_dollars
FROM ({FACT_COUNTERFACTUAL_SQL})
"""

CO2_AVOIDED_HOURLY_SQL = f"""
SELECT zone_id, datetime, gas_fill_mw, nuclear_mw, {_CO2.strip()} AS co2_avoided_kg,
       {_money(_half_away(_CO2.strip(), '10'), '0.01')} AS co2_avoided_tonnes
FROM ({_FILLS.format(fact="SELECT * FROM stored_generation", caps="SELECT * FROM hydro_caps")})
"""

MART_ANALYSIS_ROWS_SQL = f"""
SELECT *, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       CAST(hour(datetime) AS INTEGER) AS hour
FROM ({FACT_COUNTERFACTUAL_SQL})
WHERE year(datetime) BETWEEN 2015 AND 2024
"""

_ROWS = f"({MART_ANALYSIS_ROWS_SQL})"

_SUMMARY = """
avg(actual_price)::DOUBLE AS avg_actual_price, avg(gas_fill_mw)::DOUBLE AS avg_gas_fill_mw,
avg(ontario_demand_mw)::DOUBLE AS avg_demand_mw, avg(nuclear_mw)::DOUBLE AS avg_nuclear_mw,
coalesce(sum(co2_avoided_tonnes), 0)::DECIMAL(28,2) AS co2_tonnes,
coalesce(sum(cost_delta_dollars), 0)::DECIMAL(28,2) AS cost_delta
"""

ANNUAL_SUMMARY_SQL = f"""
SELECT zone_id, year, {_SUMMARY} FROM {_ROWS} r GROUP BY zone_id, year
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT zone_id, year, month, make_date(year, month, 1) AS period, {_SUMMARY}
FROM {_ROWS} r GROUP BY zone_id, year, month
"""

MONTHLY_PRICE_BAND_SQL = f"""
SELECT zone_id, year, month,
       avg_actual_price + avg_gas_fill_mw / nullif(avg_demand_mw, 0) * (95 - avg_actual_price) AS cf_price_base,
       avg_actual_price + avg_gas_fill_mw / nullif(avg_demand_mw, 0) * (70 - avg_actual_price) AS cf_price_low,
       avg_actual_price + avg_gas_fill_mw / nullif(avg_demand_mw, 0) * (120 - avg_actual_price) AS cf_price_high
FROM ({MONTHLY_SUMMARY_SQL})
"""

_CO2_RANGE = """
avg(gas_fill_mw) * 0.410 - avg(nuclear_mw) * 0.012 AS co2_low_per_hour,
avg(gas_fill_mw) * 0.650 - avg(nuclear_mw) * 0.012 AS co2_high_per_hour,
coalesce(sum(gas_fill_mw), 0)::DOUBLE * 0.410 - coalesce(sum(nuclear_mw), 0)::DOUBLE * 0.012 AS co2_low,
coalesce(sum(gas_fill_mw), 0)::DOUBLE * 0.650 - coalesce(sum(nuclear_mw), 0)::DOUBLE * 0.012 AS co2_high
"""

CO2_SENSITIVITY_MONTHLY_SQL = f"""
SELECT zone_id, year, month, {_CO2_RANGE} FROM {_ROWS} r GROUP BY zone_id, year, month
"""

CO2_SENSITIVITY_ANNUAL_SQL = f"""
SELECT zone_id, year, {_CO2_RANGE} FROM {_ROWS} r GROUP BY zone_id, year
"""

_ANNUAL_RANGE = f"""
(SELECT a.*, s.co2_low, s.co2_high FROM ({ANNUAL_SUMMARY_SQL}) a
 JOIN ({CO2_SENSITIVITY_ANNUAL_SQL}) s USING (zone_id, year))
"""

CO2_ERROR_BARS_SQL = f"""
SELECT zone_id, year, co2_tonnes::DOUBLE / 1e6 AS base_mt,
       (co2_high - co2_tonnes::DOUBLE) / 1e6 AS plus_mt,
       (co2_tonnes::DOUBLE - co2_low) / 1e6 AS minus_mt
FROM {_ANNUAL_RANGE}
"""

HEADLINE_TOTALS_SQL = f"""
SELECT a.zone_id, sum(co2_tonnes)::DOUBLE / 1e6 AS co2_base_mt, sum(co2_low) / 1e6 AS co2_low_mt,
       sum(co2_high) / 1e6 AS co2_high_mt, sum(cost_delta)::DOUBLE / 1e9 AS savings_nominal_b,
       coalesce(sum(cost_delta * d.cpi), 0)::DOUBLE / 1e9 AS savings_real_b
FROM {_ANNUAL_RANGE} a LEFT JOIN deflators d USING (year)
GROUP BY a.zone_id
"""

ANNUAL_REAL_COST_SQL = f"""
SELECT a.zone_id, a.year, a.cost_delta, d.cpi, (a.cost_delta * d.cpi)::DECIMAL(33,4) AS cost_real
FROM ({ANNUAL_SUMMARY_SQL}) a LEFT JOIN deflators d USING (year)
"""

CUMULATIVE_SAVINGS_SQL = f"""
SELECT zone_id, year, cost_delta::DOUBLE / 1e9 AS annual_b,
       (sum(cost_delta) OVER w)::DOUBLE / 1e9 AS cumulative_nominal_b,
       CASE WHEN cost_real IS NOT NULL THEN (sum(cost_real) OVER w)::DOUBLE / 1e9 END AS cumulative_real_b
FROM ({ANNUAL_REAL_COST_SQL})
WINDOW w AS (PARTITION BY zone_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NUCLEAR_SHARE_SQL = f"""
SELECT zone_id, avg(nuclear_mw / nullif(total_mw, 0) * 100.0) AS nuclear_share_pct
FROM {_ROWS} r GROUP BY zone_id
"""

MONTH_HOUR_HEATMAP_SQL = f"""
SELECT zone_id, month, hour,
       avg(nuclear_mw / nullif(total_mw, 0) * 100.0) AS nuclear_share_pct,
       avg(gas_mw / nullif(total_mw, 0) * 100.0) AS gas_share_pct,
       avg(actual_price)::DOUBLE AS avg_price
FROM {_ROWS} r GROUP BY zone_id, month, hour
"""


def _corr(x: str, y: str) -> str:
    both = f"({x} IS NOT NULL AND {y} IS NOT NULL)"
    mx, my = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
    return (
        f"CASE WHEN count({mx}) >= 2 AND var_samp({mx}) > 0 AND var_samp({my}) > 0 "
        f"THEN covar_samp({mx}, {my}) / sqrt(var_samp({mx}) * var_samp({my})) END"
    ), f"count({mx})"


def _pairs(source: str, count_name: str, with_t: bool) -> str:
    parts = []
    for pair, x, y in (
        ("gas_price", "gas_share_pct", "avg_price"),
        ("nuclear_price", "nuclear_share_pct", "avg_price"),
        ("nuclear_gas", "nuclear_share_pct", "gas_share_pct"),
    ):
        r, n = _corr(x, y)
        parts.append(f"SELECT zone_id, '{pair}' AS pair, {r} AS r, {n} AS {count_name} FROM {source} GROUP BY zone_id")
    body = " UNION ALL ".join(parts)
    if not with_t:
        return f"SELECT zone_id, pair, r, {count_name} FROM ({body})"
    return (
        f"SELECT zone_id, pair, n, r, CASE WHEN abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t "
        f"FROM ({body})"
    )


SHARE_PRICE_CORRELATIONS_SQL = _pairs(f"({MONTH_HOUR_HEATMAP_SQL})", "cells", False)

HOURLY_CORRELATIONS_SQL = _pairs(
    f"""(SELECT zone_id, gas_mw / nullif(total_mw, 0) * 100.0 AS gas_share_pct,
        nuclear_mw / nullif(total_mw, 0) * 100.0 AS nuclear_share_pct,
        actual_price::DOUBLE AS avg_price FROM {_ROWS} r)""",
    "n",
    True,
)

_FUEL_MEANS = ", ".join(
    f"avg({c})::DOUBLE AS avg_{c}"
    for c in ("nuclear_mw", "gas_mw", "hydro_mw", "wind_mw", "solar_mw", "biofuel_mw")
)

HOURLY_MIX_SQL = f"SELECT zone_id, hour, {_FUEL_MEANS} FROM {_ROWS} r GROUP BY zone_id, hour"

MONTHLY_MIX_SQL = f"SELECT zone_id, month, {_FUEL_MEANS} FROM {_ROWS} r GROUP BY zone_id, month"

MIX_TIMELINE_SQL = f"""
SELECT zone_id, year, month, year + (month - 1) / 12.0 AS period, {_FUEL_MEANS}
FROM {_ROWS} r GROUP BY zone_id, year, month
"""

HOURLY_PRICE_DISTRIBUTION_SQL = f"""
SELECT zone_id, hour, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90, mean
FROM (
  SELECT zone_id, hour, quantile_cont(actual_price::DOUBLE, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q,
         avg(actual_price)::DOUBLE AS mean
  FROM {_ROWS} r WHERE actual_price IS NOT NULL GROUP BY zone_id, hour
)
"""

CAPACITY_FACTOR_SQL = f"""
SELECT zone_id, year, CAST(round_even(m, 0) AS BIGINT) AS mean_nuclear_mw,
       round_even(m / 13500.0 * 100.0, 1) AS capacity_factor_pct, 85 AS benchmark_pct
FROM (SELECT zone_id, year, avg(nuclear_mw)::DOUBLE AS m FROM {_ROWS} r GROUP BY zone_id, year)
"""

SEASONAL_NUCLEAR_BAND_SQL = f"""
SELECT zone_id, month, avg(nuclear_mw)::DOUBLE AS nuclear_mean,
       quantile_cont(nuclear_mw::DOUBLE, 0.1) AS nuclear_min,
       quantile_cont(nuclear_mw::DOUBLE, 0.9) AS nuclear_max
FROM {_ROWS} r WHERE nuclear_mw IS NOT NULL GROUP BY zone_id, month
"""

HEATMAP_PIVOT_SQL = f"""
SELECT zone_id, month, {", ".join(f"max(CASE WHEN hour = {h} THEN avg_price END) AS h{h}" for h in range(24))}
FROM ({MONTH_HOUR_HEATMAP_SQL}) GROUP BY zone_id, month
"""

HEATMAP_EXTREMES_SQL = f"""
WITH cells AS (
  SELECT zone_id, month, hour, 'nuclear_share_pct' AS metric, nuclear_share_pct AS value FROM ({MONTH_HOUR_HEATMAP_SQL})
  UNION ALL SELECT zone_id, month, hour, 'gas_share_pct', gas_share_pct FROM ({MONTH_HOUR_HEATMAP_SQL})
  UNION ALL SELECT zone_id, month, hour, 'avg_price', avg_price FROM ({MONTH_HOUR_HEATMAP_SQL})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id, metric ORDER BY value DESC, month, hour) AS hi,
            row_number() OVER (PARTITION BY zone_id, metric ORDER BY value ASC, month, hour) AS lo
  FROM cells WHERE value IS NOT NULL
)
SELECT zone_id, metric, 'max' AS extreme, month, hour, value FROM ranked WHERE hi = 1
UNION ALL
SELECT zone_id, metric, 'min' AS extreme, month, hour, value FROM ranked WHERE lo = 1
"""

REFURBISHMENT_OVERLAY_SQL = f"""
SELECT o.outage_id, o.zone_id, o.unit, t.year, t.month, t.period, t.avg_nuclear_mw,
       least(o.end_year, 2025) - o.start_year AS window_years
FROM unit_outages o JOIN ({MIX_TIMELINE_SQL}) t
  ON t.zone_id = o.zone_id AND t.year >= o.start_year AND t.year < least(o.end_year, 2025)
"""

REFURBISHMENT_IMPACT_SQL = f"""
SELECT o.outage_id, o.zone_id, o.unit,
       count(*) FILTER (WHERE inside) AS hours_in, count(*) FILTER (WHERE NOT inside) AS hours_out,
       avg(nuclear_mw) FILTER (WHERE inside)::DOUBLE AS nuclear_in,
       avg(nuclear_mw) FILTER (WHERE NOT inside)::DOUBLE AS nuclear_out,
       avg(gas_mw) FILTER (WHERE inside)::DOUBLE AS gas_in,
       avg(gas_mw) FILTER (WHERE NOT inside)::DOUBLE AS gas_out,
       avg(actual_price) FILTER (WHERE inside)::DOUBLE AS price_in,
       avg(actual_price) FILTER (WHERE NOT inside)::DOUBLE AS price_out
FROM unit_outages o
JOIN (SELECT r.*, o2.outage_id AS oid,
             (r.year >= o2.start_year AND r.year < least(o2.end_year, 2025)) AS inside
      FROM {_ROWS} r JOIN unit_outages o2 ON o2.zone_id = r.zone_id) x ON x.oid = o.outage_id
GROUP BY o.outage_id, o.zone_id, o.unit
"""

_MONTH_NAMES = "['January','February','March','April','May','June','July','August','September','October','November','December']"

DERIVE_HYDRO_CAPS_SQL = f"""
SELECT zone_id, month, {_MONTH_NAMES}[month] AS month_name,
       CAST(round(q) AS INTEGER) AS hydro_seasonal_max_mw,
       hours
FROM (
  SELECT zone_id, CAST(month(datetime) AS INTEGER) AS month,
         quantile_cont(hydro_mw::DOUBLE, 0.95) AS q, count(*) AS hours
  FROM stored_generation WHERE hydro_mw IS NOT NULL GROUP BY ALL
)
"""

COUNTERFACTUAL_WITH_DERIVED_CAPS_SQL = _counterfactual(FACT_GRID_DEMAND_SQL, DERIVE_HYDRO_CAPS_SQL)

KEY_FINDINGS_SQL = f"""
WITH y AS (
  SELECT zone_id, year, (avg(counterfactual_price) - avg(actual_price))::DOUBLE AS premium,
         sum(co2_avoided_tonnes) AS co2_t
  FROM {_ROWS} r GROUP BY zone_id, year
), best AS (
  SELECT zone_id, year, premium,
         row_number() OVER (PARTITION BY zone_id ORDER BY premium DESC, year) AS rn
  FROM y WHERE premium IS NOT NULL
)
SELECT y.zone_id, max(b.year) AS peak_premium_year, max(b.premium) AS peak_premium,
       coalesce(sum(co2_t), 0)::DOUBLE / 1e6 AS co2_avoided_mt,
       coalesce(sum(co2_t), 0)::DOUBLE / 4.6 AS car_years
FROM y LEFT JOIN best b ON b.zone_id = y.zone_id AND b.rn = 1 AND b.year = y.year
GROUP BY y.zone_id
"""

PRICE_EXTREMES_SQL = f"""
SELECT zone_id, year, count(*) FILTER (WHERE actual_price < 0) AS negative_hours,
       count(*) FILTER (WHERE actual_price > 1000) AS spike_hours, max(actual_price) AS max_price
FROM {_ROWS} r GROUP BY zone_id, year
"""

COVERAGE_SUMMARY_SQL = f"""
SELECT zone_id, count(*) AS rows, min(datetime) AS first_hour, max(datetime) AS last_hour,
       min(datetime) FILTER (WHERE actual_price IS NOT NULL) AS first_priced_hour,
       max(datetime) FILTER (WHERE actual_price IS NOT NULL) AS last_priced_hour
FROM ({FACT_COUNTERFACTUAL_SQL}) GROUP BY zone_id
"""

COVERAGE_GAPS_SQL = f"""
SELECT zone_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS generation_hours,
       count(*) FILTER (WHERE ontario_demand_mw IS NULL) AS missing_demand,
       count(*) FILTER (WHERE ontario_demand_mw = 0) AS zero_demand,
       count(*) FILTER (WHERE hoep IS NULL) AS missing_price,
       count(*) FILTER (WHERE hoep IS NOT NULL AND ontario_demand_mw <> 0) AS priced_hours
FROM ({FACT_GRID_DEMAND_SQL}) GROUP BY ALL
"""

ZONE_SAVINGS_RANKING_SQL = f"""
SELECT year, zone_id, rnk AS rank, cost_delta, co2_tonnes FROM (
  SELECT year, zone_id, CAST(rank() OVER (PARTITION BY year ORDER BY cost_delta DESC) AS INTEGER) AS rnk,
         cost_delta, co2_tonnes
  FROM ({ANNUAL_SUMMARY_SQL})
) WHERE rnk <= 10
"""

MART_INVARIANT_VIOLATIONS_SQL = f"""
SELECT zone_id, datetime, rule FROM (
  SELECT zone_id, datetime, 'fills' AS rule FROM ({FACT_COUNTERFACTUAL_SQL})
   WHERE nuclear_mw >= 0 AND hydro_fill_mw + gas_fill_mw + import_fill_mw IS DISTINCT FROM nuclear_gap_mw
  UNION ALL
  SELECT zone_id, datetime, 'negative_fill' FROM ({FACT_COUNTERFACTUAL_SQL})
   WHERE nuclear_mw >= 0 AND (hydro_fill_mw < 0 OR gas_fill_mw < 0 OR import_fill_mw < 0 OR hydro_headroom_mw < 0)
  UNION ALL
  SELECT zone_id, datetime, 'price_order' FROM ({FACT_COUNTERFACTUAL_SQL})
   WHERE ontario_demand_mw > 0 AND counterfactual_price_low IS NOT NULL AND counterfactual_price IS NOT NULL
     AND counterfactual_price_high IS NOT NULL
     AND NOT (counterfactual_price_low <= counterfactual_price AND counterfactual_price <= counterfactual_price_high)
  UNION ALL
  SELECT zone_id, datetime, 'co2' FROM ({FACT_COUNTERFACTUAL_SQL})
   WHERE co2_avoided_kg IS DISTINCT FROM {_CO2.strip()}
)
"""

_SCENARIO_ROWS = f"""
SELECT zone_id, datetime, year,
       1.0 * nuclear_gap_mw AS adj_nuclear_gap, 1.0 * hydro_fill_mw AS adj_hydro_fill,
       1.0 * gas_fill_mw AS adj_gas_fill, 1.0 * import_fill_mw AS adj_import_fill,
       (1.0 * gas_fill_mw) / nullif(ontario_demand_mw, 0)::DOUBLE * (95.0 - actual_price::DOUBLE) AS adj_price_delta,
       actual_price::DOUBLE + (1.0 * gas_fill_mw) / nullif(ontario_demand_mw, 0)::DOUBLE * (95.0 - actual_price::DOUBLE) AS adj_price,
       (1.0 * gas_fill_mw) / nullif(ontario_demand_mw, 0)::DOUBLE * (95.0 - actual_price::DOUBLE) * ontario_demand_mw AS adj_cost_delta,
       1.0 * {_CO2.strip()} / 1e9 AS adj_co2_mt,
       actual_price, ontario_demand_mw
FROM {_ROWS} r
"""

SCENARIO_ROWS_SQL = f"""
SELECT * EXCLUDE (actual_price, ontario_demand_mw) FROM ({_SCENARIO_ROWS})
"""

SCENARIO_KPIS_SQL = f"""
SELECT zone_id, avg(adj_price) AS avg_scenario_price, avg(actual_price)::DOUBLE AS avg_actual_price,
       avg(adj_price) - avg(actual_price)::DOUBLE AS price_premium,
       coalesce(sum(adj_cost_delta), 0) / count(DISTINCT year) / 1e9 AS annual_cost_billions,
       coalesce(sum(adj_co2_mt), 0) / count(DISTINCT year) AS annual_co2_mt,
       avg(adj_gas_fill) AS avg_gas_fill_mw, count(DISTINCT year) AS years
FROM ({_SCENARIO_ROWS}) GROUP BY zone_id
"""

SCENARIO_ANNUAL_SQL = f"""
SELECT zone_id, year, avg(actual_price)::DOUBLE AS actual_price, avg(adj_price) AS scenario_price,
       avg(actual_price::DOUBLE + adj_gas_fill / nullif(ontario_demand_mw, 0)::DOUBLE * (70.0 - actual_price::DOUBLE)) AS price_at_70,
       avg(actual_price::DOUBLE + adj_gas_fill / nullif(ontario_demand_mw, 0)::DOUBLE * (120.0 - actual_price::DOUBLE)) AS price_at_120,
       avg(adj_hydro_fill) AS hydro_fill, avg(adj_gas_fill) AS gas_fill, avg(adj_import_fill) AS import_fill
FROM ({_SCENARIO_ROWS}) GROUP BY zone_id, year
"""

SCENARIO_SWEEP_SQL = f"""
WITH rows AS (
  SELECT zone_id, year, actual_price::DOUBLE AS p, ontario_demand_mw AS d, gas_fill_mw AS g, nuclear_mw AS n
  FROM ({MART_ANALYSIS_ROWS_SQL.replace("BETWEEN 2015 AND 2024", "BETWEEN 1900 AND 2999")})
), s AS (
  SELECT * FROM scenarios WHERE year_from <= year_to
), x AS (
  SELECT s.scenario_id, r.zone_id, r.year, s.reduction_pct / 100.0 AS rr, s.gas_cost::DOUBLE AS c, r.p, r.d, r.g, r.n
  FROM s JOIN rows r ON r.year BETWEEN s.year_from AND s.year_to
)
SELECT scenario_id, zone_id,
       avg(p + rr * g / nullif(d, 0) * (c - p)) AS avg_scenario_price,
       avg(p) AS avg_actual_price,
       avg(p + rr * g / nullif(d, 0) * (c - p)) - avg(p) AS price_premium,
       coalesce(sum(rr * g / nullif(d, 0) * (c - p) * d), 0) / count(DISTINCT year) / 1e9 AS annual_cost_billions,
       coalesce(sum(rr * (490 * g::BIGINT - 12 * n::BIGINT) / 1e9), 0) / count(DISTINCT year) AS annual_co2_mt,
       avg(rr * g) AS avg_gas_fill_mw, count(DISTINCT year) AS years
FROM x GROUP BY scenario_id, zone_id
"""

EXPORT_ROWS_PER_YEAR_SQL = f"""
SELECT CAST(year(datetime) AS INTEGER) AS year, count(*) AS rows_written
FROM ({FACT_COUNTERFACTUAL_SQL}) GROUP BY 1
"""
