"""Audits of the landed reports: ignored corrections, off-year rows, price warnings, report
availability and late landings. All are per-key or per-file aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.functions.columns import whole_days_between
from gridmeld.params import DEFAULT_INGEST, FUEL_COLUMNS, IngestParams

_ROW = ("file_path", "zone_id", "source_year", "landed_at", "datetime")


def feed_rows(generation: DataFrame, demand: DataFrame, price: DataFrame) -> DataFrame:
    """Parsed rows of the three feeds in one frame, tagged with their feed."""
    parts = [df.select(F.lit(name).alias("feed"), *_ROW) for name, df in (
        ("generation", generation), ("demand", demand), ("price", price))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ignored_corrections(hours: DataFrame, stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Hours reported with at least two different value tuples.

    ``versions`` and ``files`` are distinct counts per hour; Spark computes them in two
    aggregation stages, each combined map-side, so a heavily reissued hour stays cheap.
    """
    versions = hours.groupBy("zone_id", "datetime").agg(
        F.countDistinct(F.struct(*FUEL_COLUMNS)).alias("versions"),
        F.countDistinct("file_path").alias("files"),
    ).where(F.col("versions") >= 2)
    stored_keys = stored.select("zone_id", "datetime", F.lit(True).alias("already_stored"))
    won = winners.select("zone_id", "datetime", F.col("file_path").alias("winning_file"))
    return (
        versions.join(won, ["zone_id", "datetime"], "left")
        .join(stored_keys, ["zone_id", "datetime"], "left")
        .select(
            "zone_id", "datetime", "versions", "files", "winning_file",
            F.coalesce(F.col("already_stored"), F.lit(False)).alias("already_stored"),
        )
    )


def off_year_rows(rows: DataFrame) -> DataFrame:
    """Files holding hours of a year other than the one they name."""
    off = rows.where(F.col("datetime").isNotNull() & (F.year("datetime") != F.col("source_year")))
    return off.groupBy("feed", "file_path").agg(
        F.min("zone_id").alias("zone_id"), F.min("source_year").alias("source_year"),
        F.count(F.lit(1)).alias("off_year_rows"),
        F.min("datetime").alias("first_off"), F.max("datetime").alias("last_off"),
    )


def price_bound_warnings(prices: DataFrame, params: IngestParams = DEFAULT_INGEST) -> DataFrame:
    p = F.col("hoep")
    bound = F.when(p > params.price_warn_high, "high").when(p < params.price_warn_low, "low")
    return prices.select("file_path", "line_no", "zone_id", "datetime", "hoep", bound.alias("bound")).where(
        F.col("bound").isNotNull()
    )


def report_availability(gen_files: DataFrame, demand_files: DataFrame, price_files: DataFrame) -> DataFrame:
    """Per zone and every year between its first and last named year: feeds with a file."""
    files = (
        gen_files.select("zone_id", "source_year", "file_path", F.lit("generation").alias("feed"))
        .unionByName(demand_files.select("zone_id", "source_year", "file_path", F.lit("demand").alias("feed")))
        .unionByName(price_files.select("zone_id", "source_year", "file_path", F.lit("price").alias("feed")))
        .select("zone_id", F.col("source_year").cast("int").alias("year"), "file_path", "feed")
    )
    per_year = files.groupBy("zone_id", "year").agg(
        F.bool_or(F.col("feed") == "generation").alias("has_generation"),
        F.bool_or(F.col("feed") == "demand").alias("has_demand"),
        F.bool_or(F.col("feed") == "price").alias("has_price"),
        F.countDistinct("file_path").alias("files"),
    )
    years = files.groupBy("zone_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1")).select(
        "zone_id", F.explode(F.sequence("y0", "y1")).alias("year")
    )
    return years.join(per_year, ["zone_id", "year"], "left").select(
        "zone_id", "year",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_generation", "has_demand", "has_price")],
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
    )


def late_landings(rows: DataFrame, min_days: int = 30) -> DataFrame:
    """Files that landed at least ``min_days`` whole days after the last hour they report."""
    per_file = rows.where(F.col("datetime").isNotNull()).groupBy("feed", "file_path").agg(
        F.min("zone_id").alias("zone_id"), F.min("source_year").alias("source_year"),
        F.max("datetime").alias("last_hour"), F.max("landed_at").alias("landed_at"),
    )
    delay = whole_days_between(F.col("last_hour"), F.col("landed_at"))
    return per_file.select(
        "feed", "file_path", "zone_id", "source_year", "last_hour", "landed_at", delay.alias("delay_days")
    ).where(F.col("delay_days") >= min_days)
