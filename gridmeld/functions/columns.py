"""Column expressions shared by the jobs. All are Spark built-ins, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmeld.params import MONTH_NAMES

_INT_TEXT = r"^[+-]?[0-9]+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind (spaces, tabs, line ends, no-break spaces) around it."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r\xa0"))


def parse_int_text(c: str | Column) -> Column:
    """Trimmed text as INT; NULL when blank, not a whole number, or out of range."""
    t = trimmed(c)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_day(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text (trimmed) as a zone-free midnight TIMESTAMP_NTZ, NULL when invalid."""
    t = trimmed(c)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd")).cast("timestamp_ntz")


def hour_ending(day_midnight: Column, hour: Column) -> Column:
    """Hour-ending label to the hour's start: hour 1 is 00:00, hour 24 is 23:00 of the same day.

    The arithmetic is on TIMESTAMP_NTZ, so daylight-saving changes never shift it.
    """
    return F.timestamp_add("HOUR", hour - F.lit(1), day_midnight)


def parse_price_text(c: str | Column) -> Column:
    """Price text with thousands commas: commas removed, trimmed, read as DECIMAL(10,4).

    Blank, non-numeric or out-of-range text gives NULL.
    """
    t = trimmed(F.regexp_replace(col(c), ",", ""))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("decimal(10,4)"))


def ratio_pct(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100`` as DOUBLE; NULL when either is NULL or the total is 0."""
    t = col(total)
    return col(part) / F.nullif(t, F.lit(0)) * F.lit(100.0)


def month_name(month: str | Column) -> Column:
    """English month name of a month number 1..12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.try_element_at(names, col(month))


def masked_pair(x: Column, y: Column) -> tuple[Column, Column]:
    """Both values where both are present, else NULL for both."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both values are present.

    NULL when fewer than two such rows or when either side is constant (where ``corr`` would
    divide by zero).
    """
    mx, my = masked_pair(x, y)
    vx, vy = F.var_samp(mx), F.var_samp(my)
    denom = F.sqrt(vx * vy)
    return F.when((F.count(mx) >= 2) & (vx > 0) & (vy > 0), F.covar_samp(mx, my) / denom)


def pair_count(x: Column, y: Column) -> Column:
    mx, _ = masked_pair(x, y)
    return F.count(mx)


def round_money(x: Column, places: int, precision: int = 18) -> Column:
    """Round a DECIMAL half away from zero and fix its type to DECIMAL(precision, places)."""
    return F.round(x, places).cast(f"decimal({precision},{places})")


def dec(c: str | Column, precision: int = 10, scale: int = 0) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_years(ts: str | Column, year_from: int, year_to: int) -> Column:
    """``year(ts)`` in ``[year_from, year_to]``, written as a range so Parquet scans can skip."""
    t = col(ts)
    return (t >= year_start(year_from)) & (t < year_start(year_to + 1))


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock, with no time zone."""
    return F.timestamp_diff("MICROSECOND", year_start(1970), col(ts))


def utc_now() -> Column:
    """The current instant as a UTC wall-clock TIMESTAMP_NTZ, whatever the session's time zone."""
    seconds = F.unix_micros(F.current_timestamp()).cast("decimal(20,0)") / F.lit(1_000_000)
    return year_start(1970) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def whole_days_between(start_ntz: str | Column, end_utc: str | Column) -> Column:
    """Whole days, rounded down, from a UTC wall-clock TIMESTAMP_NTZ to an instant (TIMESTAMP)."""
    diff = F.unix_micros(col(end_utc)) - ntz_epoch_micros(start_ntz)
    return F.floor(diff / F.lit(86_400_000_000)).cast("int")


def ntz_literal(ts) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or ``yyyy-MM-dd HH:mm:ss`` text.

    Going through text keeps the session time zone out of it.
    """
    text = ts.isoformat(sep=" ") if hasattr(ts, "isoformat") else str(ts)
    return F.lit(text).cast("timestamp_ntz")
