"""Corrections of stored hours by reissued reports.

Loads keep the first value of an hour. This job is the deliberate exception: it replaces stored
values by those of the latest issue and shows what that does to the yearly figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeld.operators import load, marts, rollups
from gridmeld.params import DEFAULT_INGEST, DEFAULT_MODEL, FUEL_COLUMNS, IngestParams, ModelParams
from gridmeld.plans import pipeline
from gridmeld.session import staged
from gridmeld.sinks.versions import VersionedStore, part_columns

ANY_LENGTH = IngestParams(min_rows=0, min_rows_2025=0)  # a reissue may cover a part of the year


def latest_issue(issued: load.FeedLoad) -> DataFrame:
    """Per zone and hour, the values of the accepted report that landed last."""
    rows = load.accepted_rows(issued.parsed, issued.verdicts).where(F.col("datetime").isNotNull())
    if issued.feed == "price":
        rows = rows.where(F.col("hoep").isNotNull())
    order = [c for c in issued.order if c != "source_year"]
    last = rows.repartition(*load.KEY).groupBy(*load.KEY).agg(F.max(F.struct(*order, *issued.values)).alias("last"))
    return last.select(*load.KEY, F.struct(*[F.col(f"last.{c}") for c in issued.values]).alias("issue"))


def correct_stored(stored: DataFrame, issued: load.FeedLoad) -> DataFrame:
    """``stored`` with the latest issue's values, and ``corrected``: whether that changed the row.

    No row is added, and other columns stay.
    """
    joined = stored.join(latest_issue(issued), list(load.KEY), "left")
    old, new = F.struct(*issued.values), F.coalesce("issue", F.struct(*issued.values))
    joined = joined.withColumns({"issue": new, "corrected": ~old.eqNullSafe(new)})
    return joined.withColumns({c: F.col(f"issue.{c}") for c in issued.values}).select(*stored.columns, "corrected")


def changed_parts(corrected: DataFrame) -> DataFrame:
    """All rows of the store's parts in which a row was corrected."""
    parts = part_columns(corrected)
    touched = corrected.where("corrected").select(*[x.alias(name) for name, x in parts.items()]).distinct()
    rows = corrected.withColumns(parts).join(F.broadcast(touched), list(parts), "left_semi")  # a row per year and bucket
    return rows.drop("corrected", *parts)


def _zone_years(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per zone and year, the fact rows that differ in a fuel, the demand or the price."""
    measures = (*FUEL_COLUMNS, "ontario_demand_mw", "actual_price")
    old = before.select(*load.KEY, F.struct(*measures).alias("old"))
    new = after.select(*load.KEY, "year", F.struct(*measures).alias("new"))
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    return new.join(old, list(load.KEY)).groupBy("zone_id", "year").agg(F.count_if(differs).alias("hours_changed"))


def publish_corrections(
    store: VersionedStore, reports: dict[str, DataFrame], version: int, parsed: dict[str, DataFrame] | None = None
) -> int:
    """Publish ``version``: the one before it with stored hours replaced by their latest landed issue.

    All tables change together, and only the parts that hold a corrected hour are written again.
    ``parsed`` has the rows of feeds whose reports were parsed before.
    """
    loaders = {
        "generation": lambda df, s, p: load.load_generation(df, s, 0, keep=staged, parsed=p),
        "demand": lambda df, s, p: load.load_demand(df, s, 0, keep=staged, parsed=p),
        "price": lambda df, s, p: load.load_price(df, s, ANY_LENGTH, keep=staged, parsed=p),
    }
    before, replaced = store.tables(version - 1), {}
    for feed, df in reports.items():
        name = pipeline.FEED_TABLES[feed][1]
        stored = getattr(before, name)
        issued = loaders[feed](df, stored, (parsed or {}).get(feed))
        replaced[name] = changed_parts(staged(correct_stored(stored, issued), f"corrected-{feed}"))
    return store.publish(version, replaced=replaced)


def apply_report_corrections(
    store: VersionedStore, reports: dict[str, DataFrame], hydro_caps: DataFrame, params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """Publish a version with stored hours replaced by their latest landed issue, rebuild the marts
    from it, and compare the years.

    ``reports`` maps a feed (generation, demand, price) to its report rows. Rejected files change
    nothing, and a second run changes nothing. Readers see the old tables until all three are written.
    """
    span = (params.year_from, params.year_to)
    old = store.tables()
    before = staged(
        marts.analysis_rows(old.stored_generation, old.stored_demand, old.stored_price, hydro_caps, *span, params), "before"
    )
    new = store.tables(publish_corrections(store, reports, store.latest() + 1))
    new.hydro_caps = hydro_caps
    mart = pipeline.rebuild_marts(store.spark, store.root, params, tables=new)
    after = marts.with_calendar(marts.restrict_years(mart, *span))

    def totals(rows: DataFrame, when: str) -> DataFrame:
        return rollups.annual_summary(rows).select(
            "zone_id", "year", *[F.col(c).cast("decimal(28,2)").alias(f"{c}_{when}") for c in ("cost_delta", "co2_tonnes")]
        )

    figures = _zone_years(before, after).join(totals(before, "before"), ["zone_id", "year"])
    return figures.join(totals(after, "after"), ["zone_id", "year"]).select(
        "zone_id", "year", "hours_changed", "cost_delta_before", "cost_delta_after", "co2_tonnes_before", "co2_tonnes_after"
    )


def version_figures(
    store: VersionedStore, hydro_caps: DataFrame, versions: tuple[int, ...], params: ModelParams = DEFAULT_MODEL
) -> DataFrame:
    """Hours, CO2 and cost per version, zone and year, from the tables as each version had them."""
    found = []
    for number in versions:
        t = store.tables(number)
        rows = marts.analysis_rows(t.stored_generation, t.stored_demand, t.stored_price, hydro_caps, params=params)
        summary = rows.groupBy("zone_id", "year").agg(F.count("*").alias("hours"), *rollups.summary_measures())
        found.append(summary.select(
            F.lit(number).alias("version"), "zone_id", "year", "hours",
            *[F.col(c).cast("decimal(28,2)").alias(c) for c in ("co2_tonnes", "cost_delta")],
        ))
    return reduce(DataFrame.unionByName, found)


def publish_table_versions(
    store: VersionedStore, stored: dict[str, DataFrame], reports: dict[str, DataFrame], hydro_caps: DataFrame,
    params: ModelParams = DEFAULT_MODEL, ingest: IngestParams = DEFAULT_INGEST,
) -> DataFrame:
    """Publish the ``stored`` tables as version 0, with new hours of ``reports`` as version 1 and
    with their corrections as version 2; then give each version's figures.

    Every feed's file reports are part of version 1. A run that was stopped goes on after the last
    version it had published.
    """
    done, parsed = store.latest(), {}
    if done is None:
        done = store.publish(0, added=stored)
    if done < 1:
        t = store.tables(0)
        loads = [pipeline.prepare_load(feed, df, getattr(t, pipeline.FEED_TABLES[feed][1]), ingest) for feed, df in reports.items()]
        parsed = {x.feed: x.parsed for x in loads}
        added = {pipeline.FEED_TABLES[x.feed][1]: x.rows for x in loads}
        added["load_reports"] = reduce(DataFrame.unionByName, [load.file_report(x) for x in loads])
        done = store.publish(1, added=added)
    if done < 2:
        publish_corrections(store, reports, 2, parsed)
    return version_figures(store, hydro_caps, (0, 1, 2), params)
