"""Derived ceilings, headline findings, coverage, rankings and model audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeld.functions.columns import month_name
from gridmeld.operators.profiles import ranked_quantiles
from gridmeld.params import DEFAULT_MODEL, ModelParams

KEYS = ("zone_id",)


def derive_hydro_caps(stored_generation: DataFrame, quantile: float = 0.95, observed: bool = False) -> DataFrame:
    """Seasonal hydro ceiling per zone and month: a high percentile of hourly hydro output.

    Exact by default (interpolated, rounded to whole MW half away from zero). With
    ``observed`` the value of the nearest rank is returned instead, for long histories.
    """
    hydro = F.col("hydro_mw")
    hours = stored_generation.where(hydro.isNotNull()).select(
        "zone_id", F.month("datetime").alias("month"), "hydro_mw"
    )
    if not observed:
        caps = hours.groupBy("zone_id", "month").agg(
            F.round(F.percentile(hydro.cast("double"), quantile), 0).cast("int").alias("hydro_seasonal_max_mw"),
            F.count(F.lit(1)).alias("hours"),
        )
    else:
        picked = ranked_quantiles(hours, ["zone_id", "month"], "hydro_mw", (quantile,), ("cap",))
        caps = picked.select(
            "zone_id", "month", F.col("cap").cast("int").alias("hydro_seasonal_max_mw"), F.col("n").alias("hours")
        )
    return caps.select(
        "zone_id", "month", month_name("month").alias("month_name"), "hydro_seasonal_max_mw", "hours"
    )


def key_findings(rows: DataFrame, params: ModelParams = DEFAULT_MODEL, keys=KEYS) -> DataFrame:
    """Year of the highest mean price premium, and CO2 avoided in Mt and in car-years."""
    annual = rows.groupBy(*keys, "year").agg(
        (F.avg("counterfactual_price") - F.avg("actual_price")).cast("double").alias("premium"),
        F.sum("co2_avoided_tonnes").alias("co2_t"),
    )
    best = F.when(F.col("premium").isNotNull(), F.struct(F.col("year"), F.col("premium")))
    co2 = F.coalesce(F.sum("co2_t"), F.lit(0)).cast("double")
    return (
        annual.groupBy(*keys)
        .agg(
            F.max_by(best, F.when(best.isNotNull(), F.struct(F.col("premium"), -F.col("year")))).alias("best"),
            (co2 / 1e6).alias("co2_avoided_mt"),
            (co2 / F.lit(params.tonnes_co2_per_car_year)).alias("car_years"),
        )
        .select(
            *keys,
            F.col("best.year").alias("peak_premium_year"),
            F.col("best.premium").alias("peak_premium"),
            "co2_avoided_mt", "car_years",
        )
    )


def price_extremes(rows: DataFrame, keys=KEYS) -> DataFrame:
    p = F.col("actual_price")
    return rows.groupBy(*keys, "year").agg(
        F.count(F.when(p < 0, 1)).alias("negative_hours"),
        F.count(F.when(p > 1000, 1)).alias("spike_hours"),
        F.max(p).alias("max_price"),
    )


def coverage_summary(mart: DataFrame, keys=KEYS) -> DataFrame:
    priced = F.when(F.col("actual_price").isNotNull(), F.col("datetime"))
    return mart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
        F.min(priced).alias("first_priced_hour"),
        F.max(priced).alias("last_priced_hour"),
    )


def coverage_gaps(fact: DataFrame, keys=KEYS) -> DataFrame:
    """Per zone and year: generation hours whose counterfactual price cannot be formed."""
    d, p = F.col("ontario_demand_mw"), F.col("hoep")
    return fact.groupBy(*keys, F.year("datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("generation_hours"),
        F.count(F.when(d.isNull(), 1)).alias("missing_demand"),
        F.count(F.when(d == 0, 1)).alias("zero_demand"),
        F.count(F.when(p.isNull(), 1)).alias("missing_price"),
        F.count(F.when(p.isNotNull() & (d != 0), 1)).alias("priced_hours"),
    )


def zone_savings_ranking(annual: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """Top ``k`` zones per year by cost change, ties kept (rank = 1 + zones strictly above).

    A year holds every zone, so ranking a whole year in one window would put it in one task.
    Zones are first ranked inside hash buckets and only each bucket's top ``k`` (with ties)
    survive; a zone of global rank <= k is always among them, and so is every zone above it,
    so ranking the survivors gives the exact global rank.
    """
    bucket = F.pmod(F.xxhash64("zone_id"), F.lit(buckets))
    local = Window.partitionBy("year", "bucket").orderBy(F.col("cost_delta").desc())
    candidates = (
        annual.select("year", "zone_id", "cost_delta", "co2_tonnes", bucket.alias("bucket"))
        .withColumn("local_rank", F.rank().over(local))
        .where(F.col("local_rank") <= k)
    )
    overall = Window.partitionBy("year").orderBy(F.col("cost_delta").desc())
    return (
        candidates.withColumn("rank", F.rank().over(overall))
        .where(F.col("rank") <= k)
        .select("year", "zone_id", F.col("rank").cast("int").alias("rank"), "cost_delta", "co2_tonnes")
    )


def mart_invariant_violations(mart: DataFrame, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Hours breaking the model's identities, one row per hour and broken rule, in one scan."""
    n = F.col("nuclear_mw")
    fills = [F.col(c) for c in ("hydro_fill_mw", "gas_fill_mw", "import_fill_mw")]
    lo, base, hi = (F.col(c) for c in (
        "counterfactual_price_low", "counterfactual_price", "counterfactual_price_high"))
    co2 = (
        F.lit(params.gas_co2_kg_per_mwh) * F.col("gas_fill_mw").cast("long")
        - F.lit(params.nuclear_co2_kg_per_mwh) * n.cast("long")
    )
    rules = [
        ("fills", (n >= 0) & ~(fills[0] + fills[1] + fills[2]).eqNullSafe(F.col("nuclear_gap_mw"))),
        ("negative_fill", (n >= 0) & F.coalesce(
            (fills[0] < 0) | (fills[1] < 0) | (fills[2] < 0) | (F.col("hydro_headroom_mw") < 0),
            F.lit(False))),
        ("price_order", (F.col("ontario_demand_mw") > 0) & lo.isNotNull() & base.isNotNull()
         & hi.isNotNull() & ~((lo <= base) & (base <= hi))),
        ("co2", ~F.col("co2_avoided_kg").eqNullSafe(co2)),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return mart.select("zone_id", "datetime", F.explode(broken).alias("rule"))
