"""Insert-if-absent loading of parsed report rows into the stored tables.

For each key (zone, hour) the first candidate in batch order wins, and keys already stored are
never touched, so later corrections of a stored hour are ignored and a rerun inserts nothing.
The winner is picked with a grouped ``min``, and the anti-join against stored keys reuses that
grouping's partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeld.functions.columns import ntz_literal, utc_now
from gridmeld.operators import parse, validate
from gridmeld.params import DEFAULT_INGEST, IngestParams
from gridmeld.session import dealt_out

KEY = ("zone_id", "datetime")
GEN_VALUES = ("nuclear_mw", "gas_mw", "hydro_mw", "wind_mw", "solar_mw", "biofuel_mw")
DEMAND_VALUES = ("ontario_demand_mw", "market_demand_mw")
PRICE_VALUES = ("hoep",)


@dataclass
class FeedLoad:
    """Everything one feed's load produces, all lazy.

    ``files``: every landed file of the feed; ``parsed``: its parsed rows; ``verdicts``: one row per file with ``accepted``
    and the file's parsed row count in ``offered``; ``winners``: new stored rows with the
    winning ``file_path``; ``rows``: the rows to append, in the stored table's columns.
    """

    feed: str
    files: DataFrame
    parsed: DataFrame
    verdicts: DataFrame
    winners: DataFrame
    rows: DataFrame
    order: tuple[str, ...] = ()
    values: tuple[str, ...] = ()

    def against(self, stored: DataFrame) -> FeedLoad:
        """The same parsed rows and verdicts, loaded against another view of the stored table."""
        winners = insert_if_absent(_candidates(self.feed, self.parsed, self.verdicts), stored, self.order, self.values)
        return replace(self, winners=winners, rows=_with_load_time(winners, self.values))


def stored_in_range(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored rows within the datetime range of the (staged) parsed rows.

    Only those keys can collide with the new rows, and the range reaches the Parquet scan, so
    the anti-join reads a slice of the stored table instead of all of it.
    """
    lo, hi = parsed.agg(F.min("datetime"), F.max("datetime")).first()
    if lo is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("datetime").between(ntz_literal(lo), ntz_literal(hi)))


def first_wins(candidates: DataFrame, order: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """One row per key: the candidate smallest in ``order``, with its values and file.

    An hour's offers lie in different files, so they are dealt out by key before they are compared.
    """
    picked = dealt_out(candidates, *KEY).groupBy(*KEY).agg(F.min(F.struct(*order, *values)).alias("w"))
    return picked.select(*KEY, *[F.col(f"w.{c}").alias(c) for c in (*values, "source_year", "file_path")])


def insert_if_absent(
    candidates: DataFrame, stored: DataFrame, order: tuple[str, ...], values: tuple[str, ...]
) -> DataFrame:
    winners = first_wins(candidates, order, values)
    return winners.join(stored.select(*KEY), list(KEY), "left_anti")


def accepted_rows(parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Parsed rows of accepted files only: nothing of a rejected file is loaded.

    The verdict list has one row per file; adaptive execution broadcasts it once its real size
    is known, and shuffles it when there are too many files for that.
    """
    ok = verdicts.where(F.col("accepted")).select("file_path")
    return parsed.join(ok, "file_path", "left_semi")


def _with_load_time(winners: DataFrame, values: tuple[str, ...]) -> DataFrame:
    return winners.select(
        *KEY, *values, "source_year", utc_now().alias("loaded_at")
    )


def _same(df: DataFrame) -> DataFrame:
    return df


def _candidates(feed: str, parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    candidates = accepted_rows(parsed, verdicts)
    if feed != "generation":
        candidates = candidates.where(F.col("datetime").isNotNull())
    return candidates


def _feed_load(feed, files, parsed, verdicts, stored, order, values, keep, rule) -> FeedLoad:
    """Assemble a feed's load.

    When nothing is kept (a lazy plan), candidates are judged by the acceptance rule over a
    per-file window of the parsed rows, so the reports are parsed once; when parsed rows and
    verdicts are staged, candidates semi-join the stored verdicts instead.
    """
    verdicts = keep(verdicts)
    if keep is _same:
        candidates = validate.accepted_by_window(parsed, *rule)
        if feed != "generation":
            candidates = candidates.where(F.col("datetime").isNotNull())
    else:
        candidates = _candidates(feed, parsed, verdicts)
    winners = insert_if_absent(candidates, stored, order, values)
    return FeedLoad(feed, keep(files), parsed, verdicts, winners, _with_load_time(winners, values), order, values)


def load_generation(
    days: DataFrame, stored: DataFrame, min_rows: int = DEFAULT_INGEST.min_rows, keep=_same,
    parsed: DataFrame | None = None,
) -> FeedLoad:
    """The generation load. ``keep`` (for instance ``session.staged``) is applied to the
    parsed hours, the file list and the verdicts, so a writing job parses the reports once.
    ``parsed`` has the kept rows of an earlier load of the same reports."""
    hours = keep(parse.generation_hours(days)) if parsed is None else parsed
    verdicts = validate.validate_generation(days, hours, min_rows).withColumn("offered", F.col("hours"))
    order = ("source_year", "landed_at", "file_path", "element_index", "hour_index")
    rule = (validate.generation_rule_stats(), lambda c: validate.generation_accepted(c, min_rows))
    return _feed_load("generation", validate.report_files(days), hours, verdicts, stored, order, GEN_VALUES, keep, rule)


def load_demand(
    lines: DataFrame, stored: DataFrame, min_rows: int = DEFAULT_INGEST.min_rows, keep=_same,
    parsed: DataFrame | None = None,
) -> FeedLoad:
    parsed = keep(parse.demand_hours(lines)) if parsed is None else parsed
    verdicts = validate.validate_demand(parsed, min_rows).withColumn("offered", F.col("data_lines"))
    order = ("source_year", "landed_at", "file_path", "line_no")
    rule = (validate.demand_rule_stats(), lambda c: validate.demand_accepted(c, min_rows))
    return _feed_load("demand", validate.report_files(lines), parsed, verdicts, stored, order, DEMAND_VALUES, keep, rule)


def load_price(
    lines: DataFrame, stored: DataFrame, params: IngestParams = DEFAULT_INGEST, keep=_same,
    parsed: DataFrame | None = None,
) -> FeedLoad:
    parsed = keep(parse.price_hours(lines)) if parsed is None else parsed
    verdicts = validate.validate_price(parsed, params).withColumn("offered", F.col("data_lines"))
    order = ("source_year", "landed_at", "file_path", "line_no")
    rule = (validate.price_rule_stats(), lambda c: validate.price_accepted(c, params))
    return _feed_load("price", validate.report_files(lines), parsed, verdicts, stored, order, PRICE_VALUES, keep, rule)


def _counted(feed: str, candidates: DataFrame, stored: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per file: rows offered, inserted as new hours, and skipped.

    Candidates and stored keys meet in one aggregate, so the reports are parsed once. A key's list has
    a file for every issue of that hour.
    """
    offers = candidates.select(*KEY, F.struct("file_path", "source_year").alias("file"), F.struct(*order).alias("place"))
    per_key = offers.unionByName(stored.select(*KEY), allowMissingColumns=True).groupBy(*KEY).agg(
        F.min_by("file", "place").alias("winner"), F.collect_list("file").alias("files"),
        F.count_if(F.col("file").isNull()).alias("stored"),
    )

    def row(file: Column, offered: int, inserted: int) -> Column:
        return F.struct(
            file["file_path"].alias("file_path"), file["source_year"].alias("source_year"),
            F.lit(offered).cast("long").alias("offered"), F.lit(inserted).cast("long").alias("inserted"),
        )

    new = (F.col("stored") == 0) & F.col("winner").isNotNull()
    rows = F.concat(
        F.transform("files", lambda x: row(x, 1, 0)), F.filter(F.array(row(F.col("winner"), 0, 1)), lambda _: new)
    )
    files = per_key.select("zone_id", F.inline(rows)).groupBy("file_path").agg(
        F.min("zone_id").alias("zone_id"), F.min("source_year").alias("source_year"),
        F.sum("offered").alias("offered"), F.sum("inserted").alias("inserted"),
    )
    skipped = (F.col("offered") - F.col("inserted")).alias("skipped")
    return files.select(F.lit(feed).alias("feed"), "file_path", "zone_id", "source_year", "offered", "inserted", skipped)


def load_report(
    days: DataFrame, demand_lines: DataFrame, price_lines: DataFrame,
    stored_generation: DataFrame, stored_demand: DataFrame, stored_price: DataFrame,
    params: IngestParams = DEFAULT_INGEST,
) -> DataFrame:
    """Per accepted file of each feed: rows offered, inserted as new hours, and skipped.

    The feeds' loads would insert exactly these. Only the hours of generation reports are read.
    """
    least = params.min_rows
    hour, line = ("element_index", "hour_index"), ("line_no",)
    feeds = (
        ("generation", parse.generation_hour_times(days), stored_generation, hour,
         validate.generation_rule_stats(), lambda c: validate.generation_accepted(c, least)),
        ("demand", parse.demand_hours(demand_lines), stored_demand, line,
         validate.demand_rule_stats(), lambda c: validate.demand_accepted(c, least)),
        ("price", parse.price_hours(price_lines), stored_price, line,
         validate.price_rule_stats(), lambda c: validate.price_accepted(c, params)),
    )
    return reduce(DataFrame.unionByName, [
        _counted(feed, validate.accepted_by_window(parsed, stats, rule), stored, ("source_year", "landed_at", "file_path", *place))
        for feed, parsed, stored, place, stats, rule in feeds
    ])


def file_report(load: FeedLoad) -> DataFrame:
    """Per landed file: whether it was accepted, and its hours offered, inserted and skipped.

    Nothing of a rejected file is inserted or skipped. A file without data rows is rejected.
    """
    verdicts = load.verdicts.select("file_path", F.col("accepted").alias("ok"), F.col("offered").alias("rows"))
    inserted = load.winners.groupBy("file_path").agg(F.count(F.lit(1)).alias("new"))
    found = load.files.join(verdicts, "file_path", "left").join(inserted, "file_path", "left")
    offered = F.coalesce("rows", F.lit(0)).cast("long")
    accepted = F.coalesce("ok", F.lit(False)) & (offered > 0)
    new = F.coalesce("new", F.lit(0)).cast("long")
    return found.select(
        F.lit(load.feed).alias("feed"), "file_path", "zone_id", "source_year", accepted.alias("accepted"),
        offered.alias("offered"), new.alias("inserted"),
        F.when(accepted, offered - new).otherwise(F.lit(0)).cast("long").alias("skipped"),
    )


def feed_summary(load: FeedLoad, inserted_rows: DataFrame | None = None) -> DataFrame:
    """One row for the feed: batches, rejected batches, rows offered and rows inserted.

    A file without any data line has no verdict row and counts as rejected. The counts come
    from one union of per-file and per-row unit rows and one aggregate.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    ok = load.verdicts.where(F.col("accepted")).select("file_path", F.col("offered").cast("long").alias("o"))
    files = load.files.select("file_path").join(ok, "file_path", "left")
    inserted = load.winners if inserted_rows is None else inserted_rows
    parts = [
        files.select(one.alias("b"), F.when(F.col("o").isNull(), one).otherwise(zero).alias("r"),
                     F.coalesce(F.col("o"), zero).alias("o"), zero.alias("i")),
        inserted.select(zero.alias("b"), zero.alias("r"), zero.alias("o"), one.alias("i")),
    ]
    units = parts[0].unionByName(parts[1])
    return units.groupBy(F.lit(load.feed).alias("feed")).agg(
        *[F.coalesce(F.sum(c), zero).alias(name) for c, name in (
            ("b", "batches"), ("r", "batches_rejected"), ("o", "rows_offered"), ("i", "rows_inserted"))]
    )
