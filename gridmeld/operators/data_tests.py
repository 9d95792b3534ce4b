"""Data tests of the stored tables, lookups and marts: missing values, repeated keys, unknown
values and broken references. Every test gives a row, also where nothing fails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeld.params import FUELS

HOUR_KEY = ("zone_id", "datetime")
KEYS = {"hydro_caps": ("zone_id", "month"), "fuel_co2_factors": ("fuel",)}
#: Per table, the column whose values are listed, and the values.
ACCEPTED = {"hydro_caps": ("month", tuple(range(1, 13))), "fuel_co2_factors": ("fuel", FUELS)}
#: Each table refers to another one by a key of both.
REFERENCES = (
    ("fact_grid_demand", "stored_demand", HOUR_KEY),
    ("fact_grid_demand", "stored_price", HOUR_KEY),
    ("fact_counterfactual", "hydro_caps", ("zone_id", "month")),
)


def _rows(name: str, test: str, target: Column, tested: Column, failures: Column) -> list[Column]:
    return [
        F.lit(name).alias("table_name"), F.lit(test).alias("test"), target.alias("target"),
        tested.cast("long").alias("rows_tested"), failures.cast("long").alias("failures"),
    ]


def column_tests(name: str, df: DataFrame) -> DataFrame:
    """``not_null`` for every column and ``accepted_values`` where values are listed, in one scan."""
    counts = {("not_null", c): F.count_if(F.col(c).isNull()) for c in df.columns}
    if name in ACCEPTED:
        c, values = ACCEPTED[name]
        counts["accepted_values", c] = F.count_if(~F.col(c).isin(*values))
    found = df.agg(F.count("*").alias("n"), *[x.alias(f"f{k}") for k, x in enumerate(counts.values())])
    each = F.array(*[
        F.struct(F.lit(test).alias("test"), F.lit(c).alias("target"), F.col(f"f{k}").alias("failures"))
        for k, (test, c) in enumerate(counts)
    ])
    return found.select("n", F.inline(each)).select(
        F.lit(name).alias("table_name"), "test", "target", F.col("n").alias("rows_tested"), "failures"
    )


def key_test(name: str, df: DataFrame) -> DataFrame:
    """``unique``: key values that several rows hold."""
    per_key = df.groupBy(*KEYS.get(name, HOUR_KEY)).agg(F.count("*").alias("n"))
    tested = F.coalesce(F.sum("n"), F.lit(0))
    return per_key.agg(tested.alias("tested"), F.count_if(F.col("n") > 1).alias("several")).select(
        *_rows(name, "unique", F.lit("key"), F.col("tested"), F.col("several"))
    )


def reference_test(name: str, df: DataFrame, to: str, other: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``relationships``: rows without a row of the same key in the table referred to."""
    if "month" in key and "month" not in df.columns:
        df = df.withColumn("month", F.month("datetime"))
    known = other.select(*key).distinct().withColumn("known", F.lit(1))
    found = df.select(*key).join(known, list(key), "left")
    return found.agg(F.count("*").alias("tested"), F.count_if(F.col("known").isNull()).alias("lost")).select(
        *_rows(name, "relationships", F.lit(to), F.col("tested"), F.col("lost"))
    )


def run_data_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """All tests of ``tables`` by name; references to tables that aren't given are left out."""
    tests = [f(name, df) for name, df in tables.items() for f in (column_tests, key_test)]
    tests += [
        reference_test(name, tables[name], to, tables[to], key) for name, to, key in REFERENCES if {name, to} <= set(tables)
    ]
    return reduce(DataFrame.unionByName, tests)
