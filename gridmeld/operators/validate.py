"""Per-file verdicts of the three feeds. A file (one zone, year and revision) is one batch.

Statistics are plain aggregates by ``file_path``: partial aggregation runs before the
shuffle, so a large file costs one row per task, not its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeld.params import DEFAULT_INGEST, IngestParams


# Each feed's acceptance rule: the per-file statistics it needs, and the verdict built from them.
# Verdict tables aggregate the statistics per file; ``accepted_by_window`` computes the same
# statistics over a per-file window, so rows can be kept or dropped in the pass that parsed them.


def generation_rule_stats() -> dict[str, Column]:
    return {"hours": F.count(F.lit(1))}


def generation_accepted(c: dict[str, Column], min_rows: int) -> Column:
    return c["hours"] >= min_rows


def demand_rule_stats() -> dict[str, Column]:
    d = F.col("ontario_demand_mw")
    return {
        "data_lines": F.count(F.lit(1)),
        "parse_failures": F.count(F.when(~F.col("parse_ok"), 1)),
        "any_nonzero": F.bool_or(F.coalesce(d != 0, F.lit(False))),
    }


def demand_accepted(c: dict[str, Column], min_rows: int) -> Column:
    return (c["parse_failures"] == 0) & (c["data_lines"] >= min_rows) & c["any_nonzero"]


def price_rule_stats() -> dict[str, Column]:
    return {
        "data_lines": F.count(F.lit(1)),
        "parse_failures": F.count(F.when(~F.col("parse_ok"), 1)),
        "source_year": F.min("source_year"),
    }


def price_accepted(c: dict[str, Column], params: IngestParams) -> Column:
    minimum = F.when(c["source_year"] == 2025, F.lit(params.min_rows_2025)).otherwise(F.lit(params.min_rows))
    return (c["parse_failures"] == 0) & (c["data_lines"] >= minimum)


def accepted_by_window(parsed: DataFrame, stats: dict[str, Column], accepted) -> DataFrame:
    """Rows of accepted files, judged by the rule's statistics over a window of the row's file.

    A file is one zone-year report (at most a year of hours), so each window is bounded; the
    rows are shuffled once by file instead of being parsed again for a separate verdict table.
    """
    w = Window.partitionBy("file_path")
    tmp = {k: f"_rule_{k}" for k in stats}
    judged = parsed.withColumns({tmp[k]: e.over(w) for k, e in stats.items()})
    keep = accepted({k: F.col(v) for k, v in tmp.items()})
    return judged.where(keep).drop(*tmp.values())


def _cols(names) -> dict[str, Column]:
    return {k: F.col(k) for k in names}


def report_files(report: DataFrame) -> DataFrame:
    """One row per landed file with its zone and named year."""
    return report.groupBy("file_path").agg(
        F.min("zone_id").alias("zone_id"), F.min("source_year").alias("source_year")
    )


def validate_generation(days: DataFrame, hours: DataFrame, min_rows: int = DEFAULT_INGEST.min_rows) -> DataFrame:
    """Hour count against ``min_rows``; non-positive nuclear hours warn but never reject.

    ``hours`` are the file's parsed hours (``parse.generation_hours``); every landed file gets a
    verdict, a file without any usable hour having 0 hours.
    """
    n = F.col("nuclear_mw")
    stats = hours.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(n <= 0, 1)).alias("nonpositive_nuclear_hours"),
        F.avg("nuclear_mw").alias("mean_nuclear_mw"),
        F.avg("hydro_mw").alias("mean_hydro_mw"),
        F.avg("gas_mw").alias("mean_gas_mw"),
    )
    out = report_files(days).join(stats, "file_path", "left")
    hours_n = F.coalesce(F.col("hours"), F.lit(0)).cast("long")
    bad_n = F.coalesce(F.col("nonpositive_nuclear_hours"), F.lit(0)).cast("long")
    return out.select(
        "file_path", "zone_id", "source_year",
        hours_n.alias("hours"), bad_n.alias("nonpositive_nuclear_hours"),
        "mean_nuclear_mw", "mean_hydro_mw", "mean_gas_mw",
        generation_accepted({"hours": hours_n}, min_rows).alias("accepted"), (bad_n > 0).alias("warned"),
    )


def validate_demand(parsed: DataFrame, min_rows: int = DEFAULT_INGEST.min_rows) -> DataFrame:
    """Rejects files with parse failures, too few lines, or Ontario demand that is all zero.

    Isolated zero hours are counted but do not reject.
    """
    d = F.col("ontario_demand_mw")
    rule = demand_rule_stats()
    out = parsed.groupBy("file_path").agg(
        F.min("zone_id").alias("zone_id"), F.min("source_year").alias("source_year"),
        rule["data_lines"].alias("data_lines"),
        rule["parse_failures"].alias("parse_failures"),
        F.count(F.when(d <= 0, 1)).alias("nonpositive_hours"),
        F.avg(d).alias("mean_ontario_demand_mw"),
        F.min(d).alias("min_ontario_demand_mw"),
        F.max(d).alias("max_ontario_demand_mw"),
        rule["any_nonzero"].alias("any_nonzero"),
    )
    return out.select(
        "file_path", "zone_id", "source_year", "data_lines", "parse_failures", "nonpositive_hours",
        "mean_ontario_demand_mw", "min_ontario_demand_mw", "max_ontario_demand_mw",
        (~F.col("any_nonzero")).alias("all_zero"), demand_accepted(_cols(rule), min_rows).alias("accepted"),
    )


def validate_price(parsed: DataFrame, params: IngestParams = DEFAULT_INGEST) -> DataFrame:
    """Rejects files with unparsable hours or too few lines (a lower minimum for 2025).

    Prices beyond the warning bounds and NULL prices only warn.
    """
    p = F.col("hoep")
    rule = price_rule_stats()
    out = parsed.groupBy("file_path").agg(
        F.min("zone_id").alias("zone_id"), rule["source_year"].alias("source_year"),
        rule["data_lines"].alias("data_lines"),
        rule["parse_failures"].alias("parse_failures"),
        F.count(F.when(p.isNull(), 1)).alias("null_prices"),
        F.avg(p).cast("double").alias("mean_hoep"),
        F.min(p).alias("min_hoep"),
        F.max(p).alias("max_hoep"),
    )
    return out.select(
        "file_path", "zone_id", "source_year", "data_lines", "parse_failures", "null_prices",
        "mean_hoep", "min_hoep", "max_hoep",
        F.coalesce(F.col("max_hoep") > params.price_warn_high, F.lit(False)).alias("warn_high"),
        F.coalesce(F.col("min_hoep") < params.price_warn_low, F.lit(False)).alias("warn_low"),
        price_accepted(_cols(rule), params).alias("accepted"),
    )
