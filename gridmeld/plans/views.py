"""SQL access: the staging views and marts of a store registered as temporary views, so
analysts can query them with ``spark.sql`` under the same names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeld.operators import marts, staging
from gridmeld.params import DEFAULT_MODEL, ModelParams
from gridmeld.sources.tables import GridTables


def layer_frames(spark: SparkSession, root: str, params: ModelParams = DEFAULT_MODEL) -> dict[str, DataFrame]:
    t = GridTables(spark, root)
    return {
        "stg_generation": staging.stg_generation(t.stored_generation),
        "stg_demand": staging.stg_demand(t.stored_demand),
        "stg_price": staging.stg_price(t.stored_price),
        "fact_grid_demand": marts.fact_grid_demand(t.stored_generation, t.stored_demand, t.stored_price),
        "fact_counterfactual": marts.fact_counterfactual(
            t.stored_generation, t.stored_demand, t.stored_price, t.hydro_caps, params
        ),
    }


def register_views(spark: SparkSession, root: str, params: ModelParams = DEFAULT_MODEL) -> list[str]:
    """Register the layers of the store under ``root`` as temporary views; returns their names.

    Views are lazy: each query against them plans from the stored tables, so filters on the
    views reach the Parquet scans.
    """
    frames = layer_frames(spark, root, params)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)
