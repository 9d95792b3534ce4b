"""Parsing of landed reports into typed rows.

Generation reports arrive as nested days (day -> hours -> fuel readings); demand and price
reports as CSV lines with text fields. Rows landed twice (a whole file landed again) are identical. Each
report's rows are brought together whole, which is their shortest form, and copies are merged there. Only then are they taken apart into hours or readings, so these never move, and
steps that follow per file or hour of a file need no other shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeld.functions.columns import hour_ending, parse_day, parse_int_text, parse_price_text, trimmed
from gridmeld.params import FUEL_COLUMNS, FUELS
from gridmeld.session import dealt_out

_FILE = ("file_path", "zone_id", "source_year", "landed_at")
_LINE = ("file_path", "line_no", "zone_id", "source_year", "landed_at")


def is_known_fuel(reading: Column) -> Column:
    """Fuel named exactly as one of the six upper-case fuels (NULL readings are not)."""
    return F.coalesce(reading["fuel"].isin(*FUELS), F.lit(False))


def has_output(reading: Column) -> Column:
    return reading["energy_value"].isNotNull() & reading["energy_value"]["output"].isNotNull()


def is_valid_reading(reading: Column) -> Column:
    return is_known_fuel(reading) & F.coalesce(has_output(reading), F.lit(False))


def _whole_reports(rows: DataFrame) -> DataFrame:
    """Distinct rows, with those of a report in one partition (a report has at most a year of hours).

    Rows are dealt out before copies are sought: a scan task has few copies, and would hold all its
    rows in memory to find them.
    """
    return dealt_out(rows, "file_path").distinct()


def _short_hours() -> Column:
    """The hours of a day with only the fuels and outputs of their readings, each in one plain array."""
    return F.transform("hourly_data", lambda h: F.struct(
        h["hour"].alias("hour"), h["fuel_total"]["fuel"].alias("fuels"), h["fuel_total"]["energy_value"]["output"].alias("outputs"),
    )).alias("hours")


def _dated_days(days: DataFrame) -> DataFrame:
    return days.withColumn("day_start", parse_day("day")).where(F.col("day_start").isNotNull())


def _last_valid(fuel: str) -> Column:
    """Output of the hour's last valid reading of ``fuel`` (NULL when there is none)."""
    hit = F.col("output").isNotNull() & (F.col("fuel") == fuel)
    return F.max_by(F.when(hit, F.col("output")), F.when(hit, F.col("rpos")))


HOUR_COLUMNS = (
    "file_path", "element_index", "hour_index", "zone_id", "source_year", "landed_at", "datetime",
)


def generation_hours(days: DataFrame) -> DataFrame:
    """One row per reported hour with six fuel columns, copies removed.

    Days whose ``day`` is not ``yyyy-MM-dd`` and hours without ``hour`` are dropped; the
    timestamp is the day's midnight plus (hour - 1) hours, without time zone. Readings are
    exploded (an hour without readings keeps one empty reading) and one grouped aggregate per
    hour picks each fuel's last valid reading (``max_by`` on its position).
    """
    day = ("file_path", "element_index", "zone_id", "source_year", "landed_at", "day_start")
    hours = _whole_reports(_dated_days(days).select(*day, _short_hours())).select(
        *day, F.posexplode("hours").alias("hpos", "h"),
    ).where(F.col("h.hour").isNotNull())
    readings = hours.select(
        "file_path", "element_index", (F.col("hpos") + 1).alias("hour_index"),
        "zone_id", "source_year", "landed_at",
        hour_ending(F.col("day_start"), F.col("h.hour")).alias("datetime"),
        F.col("h.outputs").alias("outputs"), F.posexplode_outer("h.fuels").alias("rpos", "fuel"),
    ).withColumn("output", F.get("outputs", F.col("rpos")))
    picked = readings.groupBy(*HOUR_COLUMNS).agg(*[_last_valid(f).alias(c) for f, c in zip(FUELS, FUEL_COLUMNS)])
    return picked.select(*HOUR_COLUMNS, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in FUEL_COLUMNS])


def generation_hour_times(days: DataFrame) -> DataFrame:
    """The rows of ``generation_hours`` without their fuels, which are not read at all."""
    day = ("file_path", "element_index", "zone_id", "source_year", "landed_at", "day_start")
    hours = _whole_reports(_dated_days(days).select(*day, F.col("hourly_data.hour").alias("hours"))).select(
        *day, F.posexplode("hours").alias("hpos", "hour"),
    ).where(F.col("hour").isNotNull())
    times = hours.withColumns({
        "hour_index": F.col("hpos") + 1, "datetime": hour_ending(F.col("day_start"), F.col("hour")),
    })
    return times.select(*HOUR_COLUMNS)


def generation_readings(days: DataFrame) -> DataFrame:
    """One row per valid fuel reading, with 1-based positions of its hour and of itself."""
    day = ("file_path", "element_index", "zone_id", "source_year", "day")
    hours = (
        _whole_reports(days.where(F.col("day").isNotNull()).select(*day, _short_hours()))
        .select(*day, F.posexplode("hours").alias("hpos", "h"))
        .where(F.col("h.hour").isNotNull())
    )
    readings = hours.select(
        "file_path", "element_index", (F.col("hpos") + 1).alias("hour_index"),
        "zone_id", "source_year", "day", F.col("h.hour").alias("hour"),
        F.col("h.outputs").alias("outputs"), F.posexplode("h.fuels").alias("rpos", "fuel"),
    ).withColumn("output_mw", F.get("outputs", F.col("rpos")))
    valid = readings.where(F.col("fuel").isin(*FUELS) & F.col("output_mw").isNotNull())
    return valid.select(
        "file_path", "element_index", "hour_index", (F.col("rpos") + 1).alias("reading_index"),
        "zone_id", "source_year", "day", "hour", "fuel", "output_mw",
    )


def _size0(arr: Column) -> Column:
    return F.coalesce(F.array_size(arr), F.lit(0)).cast("long")


def dropped_hour_counts(days: DataFrame) -> DataFrame:
    """Per file: day elements, days without a usable day, hour elements, hours without hour."""
    day_ok = parse_day("day").isNotNull()
    hours = F.col("hourly_data")
    no_hour = F.filter(hours, lambda h: h.isNull() | h["hour"].isNull())
    per_row = days.select(
        "file_path", "element_index", "zone_id", "source_year",
        F.when(day_ok, 0).otherwise(1).alias("day_dropped"),
        F.when(day_ok, _size0(hours)).otherwise(0).alias("hour_elements"),
        F.when(day_ok, _size0(no_hour)).otherwise(0).alias("hours_dropped"),
    ).distinct()
    out = per_row.groupBy("file_path").agg(
        F.min("zone_id").alias("zone_id"), F.min("source_year").alias("source_year"),
        F.count(F.lit(1)).alias("day_elements"),
        F.sum("day_dropped").cast("long").alias("days_dropped"),
        F.sum("hour_elements").cast("long").alias("hour_elements"),
        F.sum("hours_dropped").cast("long").alias("hours_dropped"),
    )
    return out.withColumn("hours_kept", F.col("hour_elements") - F.col("hours_dropped"))


def ignored_readings(days: DataFrame) -> DataFrame:
    """Per file: readings, unknown or mis-cased fuels, missing values, and overridden repeats.

    Days without ``day`` and hours without ``hour`` contribute nothing. Each hour's counts come
    from array functions on its readings (a valid reading is overridden when its fuel has a
    later valid reading in the hour: valid readings minus distinct valid fuels). Copies of a
    file landed twice give the same hour key with the same counts, so a grouped ``max`` per hour
    merges them, combining map-side before the shuffle.
    """
    hours = days.where(F.col("day").isNotNull()).select(
        "file_path", "element_index", "zone_id", F.posexplode("hourly_data").alias("hpos", "h")
    ).where(F.col("h.hour").isNotNull())
    rs = F.col("h.fuel_total")
    valid = F.filter(rs, is_valid_reading)

    def size0(arr: Column) -> Column:
        return F.coalesce(F.array_size(arr), F.lit(0))

    per_hour = hours.select(
        "file_path", "element_index", "hpos",
        size0(rs).alias("readings"),
        size0(F.filter(rs, lambda r: ~is_known_fuel(r))).alias("unknown_fuel"),
        size0(F.filter(rs, lambda r: is_known_fuel(r) & ~F.coalesce(has_output(r), F.lit(False)))).alias("missing_value"),
        (size0(valid) - size0(F.array_distinct(F.transform(valid, lambda r: r["fuel"])))).alias("overridden"),
    )
    counts = ("readings", "unknown_fuel", "missing_value", "overridden")
    merged = per_hour.groupBy("file_path", "element_index", "hpos").agg(*[F.max(c).alias(c) for c in counts])
    per_file = merged.groupBy("file_path").agg(*[F.sum(c).alias(c) for c in counts])
    files = days.groupBy("file_path").agg(F.min("zone_id").alias("zone_id"))
    zero = F.lit(0).cast("long")
    return files.join(per_file, "file_path", "left").select(
        "file_path", "zone_id", *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in counts],
    )


def _data_lines(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct lines that carry data: not a preamble (leading backslash), header or blank date.

    Copies are merged on the raw text before parsing; the parse then runs in the partitions
    after that shuffle rather than in the scan's.
    """
    d = F.col("col_date")
    date = trimmed(d)
    skip = d.isNull() | (date == "") | d.startswith("\\") | (F.lower(date) == "date")
    return _whole_reports(lines.where(~skip).select(*_LINE, *columns))


def _line_datetime() -> Column:
    return hour_ending(parse_day("col_date"), parse_int_text("col_hour"))


def demand_hours(lines: DataFrame) -> DataFrame:
    """Typed demand rows; ``parse_ok`` when the hour and both demands parsed."""
    df = _data_lines(lines, ("col_date", "col_hour", "col_market_demand", "col_ontario_demand")).select(
        "file_path", "line_no", *_FILE[1:],
        _line_datetime().alias("datetime"),
        parse_int_text("col_ontario_demand").alias("ontario_demand_mw"),
        parse_int_text("col_market_demand").alias("market_demand_mw"),
    )
    ok = F.col("datetime").isNotNull() & F.col("ontario_demand_mw").isNotNull() & F.col("market_demand_mw").isNotNull()
    return df.withColumn("parse_ok", ok)


def price_hours(lines: DataFrame) -> DataFrame:
    """Typed price rows; commas stripped, unparsable prices NULL, ``parse_ok`` on the hour."""
    df = _data_lines(lines, ("col_date", "col_hour", "col_hoep")).select(
        "file_path", "line_no", *_FILE[1:],
        _line_datetime().alias("datetime"),
        parse_price_text("col_hoep").alias("hoep"),
    )
    return df.withColumn("parse_ok", F.col("datetime").isNotNull())
