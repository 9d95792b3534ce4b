"""DuckDB statements stating what the ingest and audit jobs return, for cross-checks in tests.

They run over the report and stored tables registered as views under their own names. Unlike
the Spark jobs, which fold nested arrays in place, these unnest every hour and reading and
rank with window functions, so the two compute each result in different ways.
"""

from __future__ import annotations

FUELS = ("NUCLEAR", "GAS", "HYDRO", "WIND", "SOLAR", "BIOFUEL")
_FUEL_LIST = ", ".join(f"'{f}'" for f in FUELS)

GEN_DAYS_SQL = """
SELECT * FROM gen_report_days
QUALIFY row_number() OVER (PARTITION BY file_path, element_index ORDER BY landed_at) = 1
"""


def _day(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_strptime(trim({c}), '%Y-%m-%d') END"
    )


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _fuel(fuel: str) -> str:
    return (
        f"coalesce(list_filter(h.fuel_total, lambda r: r.fuel = '{fuel}' "
        f"AND r.energy_value.output IS NOT NULL)[-1].energy_value.output, 0) AS {fuel.lower()}_mw"
    )


GENERATION_HOURS_SQL = f"""
WITH d AS (SELECT *, {_day('day')} AS day_start FROM ({GEN_DAYS_SQL})),
h AS (
  SELECT file_path, element_index, zone_id, source_year, landed_at, day_start,
         unnest(hourly_data) AS h, generate_subscripts(hourly_data, 1) AS hour_index
  FROM d WHERE day_start IS NOT NULL
)
SELECT file_path, element_index, CAST(hour_index AS INTEGER) AS hour_index, zone_id, source_year,
       landed_at, day_start + (h.hour - 1) * INTERVAL 1 HOUR AS datetime,
       {", ".join(_fuel(f) for f in FUELS)}
FROM h WHERE h.hour IS NOT NULL
"""

_READINGS = f"""
WITH h AS (
  SELECT file_path, element_index, zone_id, source_year, day,
         unnest(hourly_data) AS h, generate_subscripts(hourly_data, 1) AS hour_index
  FROM ({GEN_DAYS_SQL}) WHERE day IS NOT NULL
), hh AS (SELECT * FROM h WHERE h.hour IS NOT NULL)
SELECT file_path, element_index, CAST(hour_index AS INTEGER) AS hour_index, zone_id, source_year, day,
       h.hour AS hour, unnest(h.fuel_total) AS r, generate_subscripts(h.fuel_total, 1) AS reading_index
FROM hh
"""

GENERATION_READINGS_SQL = f"""
SELECT file_path, element_index, hour_index, CAST(reading_index AS INTEGER) AS reading_index,
       zone_id, source_year, day, hour, r.fuel AS fuel, r.energy_value.output AS output_mw
FROM ({_READINGS}) WHERE r.fuel IN ({_FUEL_LIST}) AND r.energy_value.output IS NOT NULL
"""

DROPPED_HOUR_COUNTS_SQL = f"""
SELECT file_path, min(zone_id) AS zone_id, min(source_year) AS source_year, count(*) AS day_elements,
       count(*) FILTER (WHERE ds IS NULL) AS days_dropped, he AS hour_elements, hd AS hours_dropped,
       he - hd AS hours_kept
FROM (
  SELECT *, {_day('day')} AS ds FROM ({GEN_DAYS_SQL})
) d
JOIN (
  SELECT file_path AS f,
         coalesce(sum(CASE WHEN {_day('day')} IS NOT NULL THEN coalesce(len(hourly_data), 0) END), 0) AS he,
         coalesce(sum(CASE WHEN {_day('day')} IS NOT NULL THEN coalesce(len(list_filter(hourly_data,
             lambda x: x IS NULL OR x.hour IS NULL)), 0) END), 0) AS hd
  FROM ({GEN_DAYS_SQL}) GROUP BY file_path
) s ON s.f = d.file_path
GROUP BY file_path, he, hd
"""

IGNORED_READINGS_SQL = f"""
WITH r AS (
  SELECT *, coalesce(r.fuel IN ({_FUEL_LIST}), false) AS known,
         r.energy_value.output IS NOT NULL AS has_value FROM ({_READINGS})
), v AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, element_index, hour_index, r.fuel
                               ORDER BY reading_index DESC) AS from_last
  FROM r WHERE known AND has_value
), counts AS (
  SELECT file_path, count(*) AS readings, count(*) FILTER (WHERE NOT known) AS unknown_fuel,
         count(*) FILTER (WHERE known AND NOT has_value) AS missing_value
  FROM r GROUP BY file_path
), over AS (SELECT file_path, count(*) FILTER (WHERE from_last > 1) AS overridden FROM v GROUP BY file_path)
SELECT f.file_path, f.zone_id, coalesce(readings, 0) AS readings, coalesce(unknown_fuel, 0) AS unknown_fuel,
       coalesce(missing_value, 0) AS missing_value, coalesce(overridden, 0) AS overridden
FROM (SELECT file_path, min(zone_id) AS zone_id FROM gen_report_days GROUP BY file_path) f
LEFT JOIN counts USING (file_path) LEFT JOIN over USING (file_path)
"""

_LINES = """
SELECT * FROM {table}
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY landed_at) = 1
"""


def _data_lines(table: str) -> str:
    return f"""
SELECT * FROM ({_LINES.format(table=table)})
WHERE NOT (col_date IS NULL OR trim(col_date) = '' OR starts_with(col_date, '\\')
           OR lower(trim(col_date)) = 'date')
"""


DEMAND_HOURS_SQL = f"""
SELECT *, datetime IS NOT NULL AND ontario_demand_mw IS NOT NULL AND market_demand_mw IS NOT NULL AS parse_ok
FROM (
  SELECT file_path, line_no, zone_id, source_year, landed_at,
         {_day('col_date')} + ({_int('col_hour')} - 1) * INTERVAL 1 HOUR AS datetime,
         {_int('col_ontario_demand')} AS ontario_demand_mw, {_int('col_market_demand')} AS market_demand_mw
  FROM ({_data_lines('demand_report_lines')})
)
"""

_PRICE_TEXT = "trim(replace(col_hoep, ',', ''))"

PRICE_HOURS_SQL = f"""
SELECT *, datetime IS NOT NULL AS parse_ok
FROM (
  SELECT file_path, line_no, zone_id, source_year, landed_at,
         {_day('col_date')} + ({_int('col_hour')} - 1) * INTERVAL 1 HOUR AS datetime,
         CASE WHEN regexp_matches({_PRICE_TEXT}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
              THEN TRY_CAST({_PRICE_TEXT} AS DECIMAL(10,4)) END AS hoep
  FROM ({_data_lines('price_report_lines')})
)
"""


def validate_generation_sql(min_rows: int = 8352) -> str:
    return f"""
SELECT f.file_path, f.zone_id, f.source_year, coalesce(s.hours, 0) AS hours,
       coalesce(s.bad, 0) AS nonpositive_nuclear_hours, s.mn AS mean_nuclear_mw, s.mh AS mean_hydro_mw,
       s.mg AS mean_gas_mw, coalesce(s.hours, 0) >= {min_rows} AS accepted, coalesce(s.bad, 0) > 0 AS warned
FROM (SELECT file_path, min(zone_id) AS zone_id, min(source_year) AS source_year FROM gen_report_days GROUP BY 1) f
LEFT JOIN (
  SELECT file_path, count(*) AS hours, count(*) FILTER (WHERE nuclear_mw <= 0) AS bad,
         avg(nuclear_mw)::DOUBLE AS mn, avg(hydro_mw)::DOUBLE AS mh, avg(gas_mw)::DOUBLE AS mg
  FROM ({GENERATION_HOURS_SQL}) GROUP BY 1
) s USING (file_path)
"""


def validate_demand_sql(min_rows: int = 8352) -> str:
    return f"""
SELECT *, parse_failures = 0 AND data_lines >= {min_rows} AND NOT all_zero AS accepted FROM (
  SELECT file_path, min(zone_id) AS zone_id, min(source_year) AS source_year, count(*) AS data_lines,
         count(*) FILTER (WHERE NOT parse_ok) AS parse_failures,
         count(*) FILTER (WHERE ontario_demand_mw <= 0) AS nonpositive_hours,
         avg(ontario_demand_mw)::DOUBLE AS mean_ontario_demand_mw,
         min(ontario_demand_mw) AS min_ontario_demand_mw, max(ontario_demand_mw) AS max_ontario_demand_mw,
         NOT bool_or(coalesce(ontario_demand_mw <> 0, false)) AS all_zero
  FROM ({DEMAND_HOURS_SQL}) GROUP BY file_path
)
"""


def validate_price_sql(min_rows: int = 8352, min_rows_2025: int = 2800) -> str:
    return f"""
SELECT file_path, zone_id, source_year, data_lines, parse_failures, null_prices, mean_hoep, min_hoep,
       max_hoep, coalesce(max_hoep > 2000, false) AS warn_high, coalesce(min_hoep < -200, false) AS warn_low,
       parse_failures = 0 AND data_lines >= CASE WHEN source_year = 2025 THEN {min_rows_2025} ELSE {min_rows} END
         AS accepted
FROM (
  SELECT file_path, min(zone_id) AS zone_id, min(source_year) AS source_year, count(*) AS data_lines,
         count(*) FILTER (WHERE NOT parse_ok) AS parse_failures,
         count(*) FILTER (WHERE hoep IS NULL) AS null_prices, avg(hoep)::DOUBLE AS mean_hoep,
         min(hoep) AS min_hoep, max(hoep) AS max_hoep
  FROM ({PRICE_HOURS_SQL}) GROUP BY file_path
)
"""


def _winners(parsed: str, verdicts: str, stored: str, order: str, values: str) -> str:
    return f"""
SELECT zone_id, datetime, {values}, source_year, file_path FROM (
  SELECT c.* FROM ({parsed}) c JOIN ({verdicts}) v ON v.file_path = c.file_path AND v.accepted
  WHERE c.datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.zone_id, c.datetime ORDER BY {order}) = 1
) w
WHERE NOT EXISTS (SELECT 1 FROM {stored} s WHERE s.zone_id = w.zone_id AND s.datetime = w.datetime)
"""


_GEN_VALUES = "nuclear_mw, gas_mw, hydro_mw, wind_mw, solar_mw, biofuel_mw"


def generation_winners_sql(min_rows: int = 8352) -> str:
    return _winners(
        GENERATION_HOURS_SQL, validate_generation_sql(min_rows), "stored_generation",
        "c.source_year, c.landed_at, c.file_path, c.element_index, c.hour_index", _GEN_VALUES,
    )


def demand_winners_sql(min_rows: int = 8352) -> str:
    return _winners(
        DEMAND_HOURS_SQL, validate_demand_sql(min_rows), "stored_demand",
        "c.source_year, c.landed_at, c.file_path, c.line_no", "ontario_demand_mw, market_demand_mw",
    )


def price_winners_sql(min_rows: int = 8352, min_rows_2025: int = 2800) -> str:
    return _winners(
        PRICE_HOURS_SQL, validate_price_sql(min_rows, min_rows_2025), "stored_price",
        "c.source_year, c.landed_at, c.file_path, c.line_no", "hoep",
    )


def ingest_generation_sql(min_rows: int = 8352) -> str:
    return f"SELECT zone_id, datetime, {_GEN_VALUES}, source_year FROM ({generation_winners_sql(min_rows)})"


def ingest_demand_sql(min_rows: int = 8352) -> str:
    return f"SELECT zone_id, datetime, ontario_demand_mw, market_demand_mw, source_year FROM ({demand_winners_sql(min_rows)})"


def ingest_price_sql(min_rows: int = 8352, min_rows_2025: int = 2800) -> str:
    return f"SELECT zone_id, datetime, hoep, source_year FROM ({price_winners_sql(min_rows, min_rows_2025)})"


def _feed_parts() -> list[tuple[str, str, str, str]]:
    return [
        ("generation", GENERATION_HOURS_SQL, validate_generation_sql(), generation_winners_sql()),
        ("demand", DEMAND_HOURS_SQL, validate_demand_sql(), demand_winners_sql()),
        ("price", PRICE_HOURS_SQL, validate_price_sql(), price_winners_sql()),
    ]


LOAD_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, v.file_path, v.zone_id, v.source_year, coalesce(o.n, 0) AS offered,
       coalesce(i.n, 0) AS inserted, coalesce(o.n, 0) - coalesce(i.n, 0) AS skipped
FROM ({verdicts}) v
LEFT JOIN (SELECT file_path, count(*) AS n FROM ({parsed}) GROUP BY 1) o USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n FROM ({winners}) GROUP BY 1) i USING (file_path)
WHERE v.accepted
"""
    for feed, parsed, verdicts, winners in _feed_parts()
)

_REPORT_TABLE = {"generation": "gen_report_days", "demand": "demand_report_lines", "price": "price_report_lines"}

INGEST_ALL_FEEDS_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed,
       (SELECT count(DISTINCT file_path) FROM {_REPORT_TABLE[feed]}) AS batches,
       (SELECT count(DISTINCT file_path) FROM {_REPORT_TABLE[feed]})
         - (SELECT count(*) FROM ({verdicts}) WHERE accepted) AS batches_rejected,
       (SELECT count(*) FROM ({parsed}) p JOIN ({verdicts}) v ON v.file_path = p.file_path AND v.accepted)
         AS rows_offered,
       (SELECT count(*) FROM ({winners})) AS rows_inserted
"""
    for feed, parsed, verdicts, winners in _feed_parts()
)

IGNORED_CORRECTIONS_SQL = f"""
WITH h AS ({GENERATION_HOURS_SQL}),
k AS (
  SELECT zone_id, datetime, count(DISTINCT ({_GEN_VALUES})) AS versions, count(DISTINCT file_path) AS files
  FROM h GROUP BY zone_id, datetime HAVING count(DISTINCT ({_GEN_VALUES})) >= 2
)
SELECT k.zone_id, k.datetime, k.versions, k.files, w.file_path AS winning_file,
       s.zone_id IS NOT NULL AS already_stored
FROM k
LEFT JOIN ({generation_winners_sql()}) w ON w.zone_id = k.zone_id AND w.datetime = k.datetime
LEFT JOIN stored_generation s ON s.zone_id = k.zone_id AND s.datetime = k.datetime
"""

_FEED_ROWS = f"""
SELECT 'generation' AS feed, file_path, zone_id, source_year, landed_at, datetime FROM ({GENERATION_HOURS_SQL})
UNION ALL SELECT 'demand', file_path, zone_id, source_year, landed_at, datetime FROM ({DEMAND_HOURS_SQL})
UNION ALL SELECT 'price', file_path, zone_id, source_year, landed_at, datetime FROM ({PRICE_HOURS_SQL})
"""

OFF_YEAR_ROWS_SQL = f"""
SELECT feed, file_path, min(zone_id) AS zone_id, min(source_year) AS source_year, count(*) AS off_year_rows,
       min(datetime) AS first_off, max(datetime) AS last_off
FROM ({_FEED_ROWS}) WHERE datetime IS NOT NULL AND year(datetime) <> source_year
GROUP BY feed, file_path
"""

LATE_LANDINGS_SQL = f"""
SELECT * FROM (
  SELECT feed, file_path, min(zone_id) AS zone_id, min(source_year) AS source_year, max(datetime) AS last_hour,
         max(landed_at) AS landed_at,
         CAST(floor((epoch_us(max(landed_at)) - epoch_us(max(datetime))) / 86400000000.0) AS INTEGER) AS delay_days
  FROM ({_FEED_ROWS}) WHERE datetime IS NOT NULL GROUP BY feed, file_path
) WHERE delay_days >= 30
"""

PRICE_BOUND_WARNINGS_SQL = f"""
SELECT file_path, line_no, zone_id, datetime, hoep, CASE WHEN hoep > 2000 THEN 'high' ELSE 'low' END AS bound
FROM ({PRICE_HOURS_SQL}) WHERE hoep > 2000 OR hoep < -200
"""

REPORT_AVAILABILITY_SQL = """
WITH f AS (
  SELECT 'generation' AS feed, file_path, min(zone_id) AS zone_id, CAST(min(source_year) AS INTEGER) AS year
  FROM gen_report_days GROUP BY file_path
  UNION ALL SELECT 'demand', file_path, min(zone_id), CAST(min(source_year) AS INTEGER) FROM demand_report_lines GROUP BY file_path
  UNION ALL SELECT 'price', file_path, min(zone_id), CAST(min(source_year) AS INTEGER) FROM price_report_lines GROUP BY file_path
), z AS (
  SELECT zone_id, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM f GROUP BY zone_id
)
SELECT z.zone_id, z.year,
       coalesce(bool_or(f.feed = 'generation'), false) AS has_generation,
       coalesce(bool_or(f.feed = 'demand'), false) AS has_demand,
       coalesce(bool_or(f.feed = 'price'), false) AS has_price,
       count(DISTINCT f.file_path) AS files
FROM z LEFT JOIN f ON f.zone_id = z.zone_id AND f.year = z.year
GROUP BY z.zone_id, z.year
"""
