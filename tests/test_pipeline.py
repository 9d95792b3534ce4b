"""The writing jobs on a scratch store: reruns insert nothing, exports read back, refreshes match
a full rebuild."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from gridmeld.operators import marts
from gridmeld.params import IngestParams
from gridmeld.plans import ingest, pipeline, views
from gridmeld.sources.tables import GridTables, read_table, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# low enough that every feed of the small tables has accepted files
PARAMS = IngestParams(min_rows=3000, min_rows_2025=200)
STORE_TABLES = ("stored_generation", "stored_demand", "stored_price", "hydro_caps")


def make_store(spark, source: str) -> str:
    root = tempfile.mkdtemp(prefix="gridmeld-store-")
    for name in STORE_TABLES:
        df = read_table(spark, source, name)
        w = df.write.mode("append")
        if "source_year" in df.columns:
            w = w.partitionBy("source_year")
        w.parquet(table_path(root, name))
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def ingested(spark):
    source = data_dir("odd")
    store = make_store(spark, source)
    first = {r["feed"]: r.asDict() for r in pipeline.ingest_all_feeds_into(spark, source, store, PARAMS).collect()}
    return source, store, first


def test_first_run_matches_lazy_summary(spark, ingested):
    source, _, first = ingested
    lazy = {r["feed"]: r.asDict() for r in ingest.ingest_summary(spark, source, PARAMS).collect()}
    assert first == lazy
    # every demand file of these tables has unparsable lines, so only two feeds insert
    assert first["generation"]["rows_inserted"] > 0 and first["price"]["rows_inserted"] > 0
    assert all(first[f]["rows_inserted"] <= first[f]["rows_offered"] for f in first)


def test_stored_tables_grow_by_inserted_rows(spark, ingested):
    source, store, first = ingested
    for feed, name in (("generation", "stored_generation"), ("demand", "stored_demand"), ("price", "stored_price")):
        before = read_table(spark, source, name).count()
        after = read_table(spark, store, name)
        assert after.count() == before + first[feed]["rows_inserted"]
        assert after.groupBy("zone_id", "datetime").count().where("count > 1").count() == 0


def test_second_run_inserts_nothing_and_changes_nothing(spark, ingested):
    source, store, _ = ingested
    t = GridTables(spark, store)
    snapshot = {n: _rows(getattr(t, n).drop("loaded_at")) for n in ("stored_generation", "stored_demand", "stored_price")}
    mart_before = _rows(pipeline.read_mart(spark, pipeline.Store(store).fact_counterfactual))
    second = pipeline.ingest_all_feeds_into(spark, source, store, PARAMS).collect()
    assert all(r["rows_inserted"] == 0 for r in second)
    for n, rows in snapshot.items():
        assert _rows(getattr(t, n).drop("loaded_at")) == rows
    assert _rows(pipeline.read_mart(spark, pipeline.Store(store).fact_counterfactual)) == mart_before


def test_refresh_matches_full_rebuild(spark):
    source = data_dir("odd")
    store = make_store(spark, source)
    pipeline.rebuild_marts(spark, store)
    t = GridTables(spark, store)
    loads = t.stored_generation.select(F.min("loaded_at"), F.max("loaded_at")).first()
    since = loads[0] + (loads[1] - loads[0]) / 2
    touched = pipeline.touched_zone_years(t, since).collect()
    rebuilt = pipeline.refresh_mart_years(spark, store, since)
    full = marts.fact_counterfactual(t.stored_generation, t.stored_demand, t.stored_price, t.hydro_caps)
    keys = {(r["zone_id"], r["year"]) for r in touched}
    want = [tuple(r) for r in full.collect() if (r["zone_id"], r["datetime"].year) in keys]
    assert_same_rows(rebuilt, want)
    stored = pipeline.read_mart(spark, pipeline.Store(store).fact_counterfactual).select(*marts.MART_COLUMNS)
    assert_same_rows(stored, [tuple(r) for r in full.collect()])


def test_export_reads_back_as_analysis_rows(spark, ingested):
    _, store, _ = ingested
    rows = pipeline.read_mart_export(spark, pipeline.Store(store).export, 2015, 2024)
    t = GridTables(spark, store)
    lazy = marts.analysis_rows(t.stored_generation, t.stored_demand, t.stored_price, t.hydro_caps, 2015, 2024)
    assert_same_rows(rows, [tuple(r) for r in lazy.select(*rows.columns).collect()])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rows.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in out.getvalue()


def test_views_answer_sql(spark):
    root = data_dir("sf0.01")
    names = views.register_views(spark, root)
    assert set(names) == {"stg_generation", "stg_demand", "stg_price", "fact_grid_demand", "fact_counterfactual"}
    n = spark.sql("SELECT count(*) FROM fact_counterfactual WHERE gas_fill_mw >= 0").first()[0]
    assert n == read_table(spark, root, "stored_generation").count()
