"""What-if scenarios that redo the merit order for a partly reduced nuclear fleet.

Scaling the full dispatch overstates gas and imports: with little output lost, spare hydro covers
most of it. Here the lost output meets an ordered list of tiers, each taking what it has room for.

What the first tiers take together is the lost output up to their joint room. For an hour that is
linear in the reduction up to the percentage where the room is used up, and constant beyond. So
hours are summed once per zone, year, tier and that percentage, and every reduction is answered from
those sums: no hour is read twice, however many scenarios there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeld.operators.dispatch import Tier, merit_order
from gridmeld.params import DEFAULT_MODEL, ModelParams

NEVER = 101  # beyond every reduction in percent


def _weights() -> dict[str, Column]:
    """Factors that a tier's output is summed with; all but the first only where a price exists."""
    p, d = F.col("actual_price").cast("double"), F.col("ontario_demand_mw")
    priced = F.col("actual_price").isNotNull() & F.coalesce(d != 0, F.lit(False))
    one = F.lit(1.0)
    return {
        "mw": one, "priced": F.when(priced, one), "value": F.when(priced, p),
        "share": F.when(priced, one / d), "share_value": F.when(priced, p / d),
    }


def dispatch_terms(rows: DataFrame, tiers: tuple[Tier, ...], keys=("zone_id",)) -> DataFrame:
    """Sums per zone, year, tier and the reduction ``from_pct`` at which the tiers up to it are full.

    ``n_*`` add the whole nuclear output and ``room_*`` the joint room. Hours without a nuclear value
    count as if the first tier were full at any reduction, and the others unused.
    """
    n = F.col("nuclear_mw").cast("long")
    first = F.expr(tiers[0].room).cast("long")
    room, levels = F.lit(0).cast("long"), []
    for k, tier in enumerate(tiers):
        if tier.room is None:
            full = F.lit(NEVER)
        else:
            room = room + F.expr(tier.room).cast("long")
            full = F.when(n > 0, F.least(F.floor(room * 100 / n) + 1, F.lit(NEVER))).otherwise(NEVER)
        levels.append(F.struct(
            F.lit(k).alias("tier"),
            F.when(n.isNull(), 0).otherwise(full).cast("int").alias("from_pct"),
            F.when(n.isNull(), first).otherwise(room).alias("room"),
        ))
    weights = _weights()
    hours = rows.select(*keys, "year", n.alias("n"), *[w.alias(k) for k, w in weights.items()], F.inline(F.array(*levels)))
    return hours.groupBy(*keys, "year", "tier", "from_pct").agg(
        F.count("*").alias("hours"), F.count("n").alias("known"), F.count("priced").alias("priced_hours"),
        F.sum("value").alias("price_sum"),
        *[F.coalesce(F.sum(F.col(x) * F.col(w)), F.lit(0.0)).alias(f"{x}_{w}") for w in weights for x in ("n", "room")],
    )


def redispatch_scenarios(
    rows: DataFrame, scenarios: DataFrame, params: ModelParams = DEFAULT_MODEL,
    tiers: tuple[Tier, ...] | None = None, keys=("zone_id",),
) -> DataFrame:
    """Per scenario and zone: mean fill of every tier, hours that need the last one, price, cost, CO2.

    Price, cost and CO2 follow the tier named ``gas``. Reductions are whole percentages up to 100.
    """
    tiers = tiers or merit_order(params)
    names = [t.name for t in tiers]
    valid = scenarios.where("year_from <= year_to AND reduction_pct BETWEEN 0 AND 100")
    reductions = [r[0] for r in valid.select("reduction_pct").distinct().collect()]  # 101 at most
    if not reductions:
        reductions = [0]
    terms = dispatch_terms(rows, tiers, keys).withColumn(
        "reduction_pct", F.explode(F.array(*[F.lit(x) for x in sorted(reductions)]))
    )
    full = F.col("from_pct") <= F.col("reduction_pct")
    r = F.col("reduction_pct") / F.lit(100.0)

    def upto(k: int, weight: str) -> Column:
        """What the tiers up to ``k`` take together, summed with a weight."""
        taken = F.when(full, F.col(f"room_{weight}")).otherwise(r * F.col(f"n_{weight}"))
        return F.sum(F.when(F.col("tier") == k, taken).otherwise(0.0))

    def fill(k: int, weight: str = "mw") -> Column:
        return upto(k, weight) - upto(k - 1, weight) if k else upto(k, weight)

    of_first, gas, last = F.col("tier") == 0, names.index("gas"), len(tiers) - 1
    per_year = terms.groupBy(*keys, "year", "reduction_pct").agg(
        F.sum(F.when(of_first, F.col("hours"))).alias("hours"),
        F.sum(F.when(of_first, F.col("priced_hours"))).alias("priced_hours"),
        F.sum(F.when(of_first, F.col("price_sum"))).alias("price_sum"),
        F.sum(F.when((F.col("tier") == last - 1) & full, F.col("known")).otherwise(0)).alias("last_hours"),
        F.sum(F.when(F.col("tier") == last, r * F.col("n_mw")).otherwise(0.0)).alias("lost"),
        *[fill(k).alias(f"fill_{k}") for k in range(len(tiers))],
        *[fill(gas, w).alias(f"gas_{w}") for w in ("priced", "value", "share", "share_value")],
    )
    ranges = valid.select("year_from", "year_to").distinct()
    years = ranges.select("*", F.explode(F.sequence("year_from", "year_to")).alias("year"))
    sums = [c for c in per_year.columns if c not in (*keys, "year", "reduction_pct")]
    per_range = per_year.join(years, "year").groupBy(*keys, "reduction_pct", "year_from", "year_to").agg(
        F.count("*").alias("years"), *[F.sum(c).alias(c) for c in sums]
    )
    out = per_range.join(valid, ["reduction_pct", "year_from", "year_to"])
    c, years = F.col("gas_cost"), F.col("years")
    price = (F.col("price_sum") + c * F.col("gas_share") - F.col("gas_share_value")) / F.nullif("priced_hours", F.lit(0))
    co2 = params.gas_co2_kg_per_mwh * F.col(f"fill_{gas}") - params.nuclear_co2_kg_per_mwh * F.col("lost")
    return out.select(
        "scenario_id", *keys,
        *[(F.col(f"fill_{k}") / F.col("hours")).alias(f"avg_{name}_fill_mw") for k, name in enumerate(names)],
        F.col("last_hours").alias(f"{names[-1]}_hours"),
        price.alias("avg_scenario_price"),
        ((c * F.col("gas_priced") - F.col("gas_value")) / years / 1e9).alias("annual_cost_billions"),
        (co2 / years / 1e9).alias("annual_co2_mt"),
        "years",
    )
